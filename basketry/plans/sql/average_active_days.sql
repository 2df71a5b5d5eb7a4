, act AS (SELECT customer_id, min(invoice_ts) AS first_purchase, max(invoice_ts) AS last_purchase,
       CAST((epoch_us(max(invoice_ts)) - epoch_us(min(invoice_ts))) // 86400000000 AS BIGINT) AS active_days
FROM win WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT avg(active_days) AS avg_active_days FROM act
