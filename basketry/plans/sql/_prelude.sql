WITH lines AS (
  SELECT invoice_no, stock_code, description, quantity,
         try_cast(nullif(regexp_extract(invoice_date, '^\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*$', 1), '') AS TIMESTAMP) AS invoice_ts,
         CAST(unit_price AS DECIMAL(18,4)) AS unit_price, customer_id, country
  FROM invoice_lines
),
bounds AS (
  SELECT CAST(min(invoice_ts) AS DATE) AS d0, CAST(max(invoice_ts) AS DATE) AS d1 FROM lines
),
win AS (
  SELECT l.* FROM lines l, bounds b
  WHERE l.invoice_ts >= CAST(b.d0 AS TIMESTAMP) AND l.invoice_ts <= CAST(b.d1 AS TIMESTAMP)
),
anchor AS (SELECT max(invoice_ts) AS a FROM win),
rfm_exact AS (
  SELECT customer_id,
         max(invoice_ts) AS last_ts,
         CAST((epoch_us(any_value(a)) - epoch_us(max(invoice_ts))) // 86400000000 AS BIGINT) AS recency,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
         coalesce(sum(quantity * unit_price), 0) AS monetary_exact
  FROM win, anchor WHERE customer_id IS NOT NULL GROUP BY customer_id
),
rfm AS (
  SELECT customer_id, recency, frequency, CAST(monetary_exact AS DOUBLE) AS monetary FROM rfm_exact
)
