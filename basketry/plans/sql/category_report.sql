, categorised AS (SELECT l.*, coalesce(c.category, 'Uncategorised') AS category
                  FROM lines l LEFT JOIN product_categories c USING (stock_code)),
sold AS (SELECT coalesce(c.category, 'Uncategorised') AS category, sum(quantity) AS net_quantity,
                coalesce(sum(quantity * unit_price), 0) AS total_sales, count(DISTINCT customer_id) AS customer_count
         FROM win LEFT JOIN product_categories c USING (stock_code) GROUP BY 1),
rates AS (SELECT category, count(*) AS line_count, count(*) FILTER (quantity < 0) AS return_count
          FROM categorised GROUP BY category)
SELECT category, CAST(coalesce(net_quantity, 0) AS BIGINT) AS net_quantity,
       CAST(coalesce(total_sales, 0) AS DOUBLE) AS total_sales,
       CAST(coalesce(total_sales, 0) AS DOUBLE) / nullif((SELECT CAST(sum(total_sales) AS DOUBLE) FROM sold), 0) AS sales_share,
       coalesce(customer_count, 0) AS customer_count, line_count, return_count, return_count / line_count AS return_rate
FROM rates LEFT JOIN sold USING (category)
