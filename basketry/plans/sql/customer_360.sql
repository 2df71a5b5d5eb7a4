SELECT customer_id, substr(CAST(customer_id AS VARCHAR), 1, 8) AS short_customer_id,
       min(invoice_ts) AS first_purchase, max(invoice_ts) AS last_purchase,
       CAST((epoch_us(max(invoice_ts)) - epoch_us(min(invoice_ts))) // 86400000000 AS BIGINT) AS active_days,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS order_count,
       CAST((epoch_us(any_value(a)) - epoch_us(max(invoice_ts))) // 86400000000 AS BIGINT) AS recency,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
       CAST(coalesce(sum(quantity * unit_price), 0) AS DOUBLE) AS monetary
FROM win, anchor WHERE customer_id IS NOT NULL GROUP BY customer_id
