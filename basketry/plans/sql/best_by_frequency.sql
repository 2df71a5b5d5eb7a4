, ranked AS (
  SELECT row_number() OVER (ORDER BY frequency DESC, customer_id ASC) AS rk, * FROM rfm
)
SELECT CAST(rk AS INTEGER) AS rank, customer_id, substr(CAST(customer_id AS VARCHAR), 1, 8) AS short_customer_id,
       recency, frequency, monetary
FROM ranked WHERE rk <= 5
