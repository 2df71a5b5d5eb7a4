SELECT customer_id, CAST(count(DISTINCT invoice_no) AS BIGINT) AS order_count
FROM win WHERE customer_id IS NOT NULL GROUP BY customer_id
