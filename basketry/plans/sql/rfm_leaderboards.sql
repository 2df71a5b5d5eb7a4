, ranked AS (
  SELECT 'recency' AS board, row_number() OVER (ORDER BY recency ASC, customer_id ASC) AS rk, * FROM rfm
  UNION ALL
  SELECT 'frequency', row_number() OVER (ORDER BY frequency DESC, customer_id ASC), * FROM rfm
  UNION ALL
  SELECT 'monetary', row_number() OVER (ORDER BY monetary DESC, customer_id ASC), * FROM rfm
)
SELECT board, CAST(rk AS INTEGER) AS rank, customer_id, substr(CAST(customer_id AS VARCHAR), 1, 8) AS short_customer_id,
       recency, frequency, monetary
FROM ranked WHERE rk <= 5
