, rs AS (
  SELECT CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders,
         CAST(count(DISTINCT invoice_no) FILTER (WHERE quantity < 0 OR starts_with(invoice_no, 'C')) AS BIGINT) AS refund_orders
  FROM win
)
SELECT total_orders, refund_orders,
       CASE WHEN total_orders = 0 THEN NULL ELSE CAST(refund_orders * 100 AS DOUBLE) / CAST(total_orders AS DOUBLE) END AS refund_pct
FROM rs
