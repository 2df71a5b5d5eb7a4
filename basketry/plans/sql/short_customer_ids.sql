SELECT customer_id, substr(CAST(customer_id AS VARCHAR), 1, 8) AS short_customer_id FROM rfm
