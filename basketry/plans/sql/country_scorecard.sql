, cs AS (
  SELECT country, CAST(count(*) AS BIGINT) AS line_count,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoice_count,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
         CAST(coalesce(sum(quantity * unit_price), 0) AS DOUBLE) AS total_sales,
         CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS return_line_count
  FROM win WHERE country IS NOT NULL GROUP BY country
)
SELECT cs.*, CASE WHEN g.longitude IS NOT NULL THEN g.latitude END AS latitude,
       CASE WHEN g.latitude IS NOT NULL THEN g.longitude END AS longitude
FROM cs LEFT JOIN gazetteer g ON cs.country = g.country
