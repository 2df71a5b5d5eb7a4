, c AS (
  SELECT customer_id, min(invoice_ts) AS f, max(invoice_ts) AS l,
         count(DISTINCT invoice_no) AS freq, coalesce(sum(quantity * unit_price), 0) AS mon
  FROM win WHERE customer_id IS NOT NULL GROUP BY customer_id
),
h AS (
  SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
         CAST(count(DISTINCT stock_code) AS BIGINT) AS product_count,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders,
         CAST(count(DISTINCT invoice_no) FILTER (WHERE quantity < 0 OR starts_with(invoice_no, 'C')) AS BIGINT) AS refund_orders,
         coalesce(sum(quantity * unit_price), 0) AS sales,
         coalesce(sum(quantity * unit_price * 0.70), 0) AS cost
  FROM win
),
m AS (
  SELECT avg((epoch_us(l) - epoch_us(f)) // 86400000000) AS avg_active_days,
         avg((epoch_us((SELECT a FROM anchor)) - epoch_us(l)) // 86400000000) AS avg_recency,
         avg(freq) AS avg_frequency,
         CAST(sum(mon) AS DOUBLE) / nullif(count(*), 0) AS avg_monetary
  FROM c
)
SELECT (SELECT min(invoice_ts) FROM lines) AS min_ts, (SELECT max(invoice_ts) FROM lines) AS max_ts,
       customer_count, product_count, avg_active_days, total_orders, refund_orders,
       CASE WHEN total_orders = 0 THEN NULL ELSE CAST(refund_orders * 100 AS DOUBLE) / CAST(total_orders AS DOUBLE) END AS refund_pct,
       CAST(sales AS DOUBLE) AS total_sales, CAST(cost AS DOUBLE) AS total_cost, CAST(sales - cost AS DOUBLE) AS total_profit,
       avg_recency, avg_frequency, avg_monetary
FROM h, m
