, opc AS (
  SELECT customer_id, CAST(count(DISTINCT invoice_no) AS BIGINT) AS order_count
  FROM win WHERE customer_id IS NOT NULL GROUP BY customer_id
),
ranked AS (SELECT row_number() OVER (ORDER BY order_count ASC, customer_id ASC) AS rk, * FROM opc)
SELECT CAST(rk AS INTEGER) AS rank, customer_id, order_count FROM ranked WHERE rk <= 5
