, pp AS (SELECT description,
       CAST(coalesce(sum(quantity * unit_price), 0) AS DOUBLE) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(0.30 * coalesce(sum(quantity * unit_price), 0) AS DOUBLE) AS total_profit,
       CASE WHEN coalesce(sum(quantity * unit_price), 0) = 0 THEN NULL
            ELSE CAST(0.30 * coalesce(sum(quantity * unit_price), 0) AS DOUBLE)
                 / CAST(coalesce(sum(quantity * unit_price), 0) AS DOUBLE) END AS profit_margin
FROM win WHERE description IS NOT NULL GROUP BY description),
sp AS (SELECT * FROM pp WHERE total_sales > 0 AND total_quantity > 10 AND profit_margin > 0 AND profit_margin < 1),
ranked AS (SELECT row_number() OVER (ORDER BY round(profit_margin, 6) DESC, total_profit DESC, description ASC) AS rk, * FROM sp)
SELECT CAST(rk AS INTEGER) AS rank, description, total_sales, total_quantity, total_profit, profit_margin
FROM ranked WHERE rk <= 5
