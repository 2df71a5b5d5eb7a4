, dated AS (SELECT *, CAST(date_trunc('month', invoice_ts) AS DATE) AS month FROM win),
totals AS (
  SELECT month, country, CAST(coalesce(sum(quantity * unit_price), 0) AS DOUBLE) AS net_sales,
         count(DISTINCT invoice_no) AS invoice_count, count(DISTINCT customer_id) AS customer_count
  FROM dated GROUP BY month, country
  UNION ALL
  SELECT month, NULL, CAST(coalesce(sum(quantity * unit_price), 0) AS DOUBLE),
         count(DISTINCT invoice_no), count(DISTINCT customer_id)
  FROM dated GROUP BY month)
SELECT t.*, CASE WHEN p.net_sales > 0 THEN (t.net_sales - p.net_sales) / p.net_sales END AS sales_growth
FROM totals t LEFT JOIN totals p
  ON p.country IS NOT DISTINCT FROM t.country AND p.month + INTERVAL 1 MONTH = t.month
