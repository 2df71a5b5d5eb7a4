, raw AS (
  SELECT *, try_cast(nullif(regexp_extract(invoice_date, '^\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*$', 1), '') AS TIMESTAMP) AS t
  FROM invoice_lines
),
counts AS (
  SELECT 'unparsed_time' AS "check", count(*) FILTER (WHERE t IS NULL) AS bad_rows FROM raw
  UNION ALL SELECT 'null_customer', count(*) FILTER (WHERE customer_id IS NULL) FROM raw
  UNION ALL SELECT 'null_description', count(*) FILTER (WHERE description IS NULL) FROM raw
  UNION ALL SELECT 'null_price', count(*) FILTER (WHERE unit_price IS NULL) FROM raw
  UNION ALL SELECT 'zero_price', count(*) FILTER (WHERE unit_price = 0) FROM raw
  UNION ALL SELECT 'negative_price', count(*) FILTER (WHERE unit_price < 0) FROM raw
  UNION ALL SELECT 'negative_quantity', count(*) FILTER (WHERE quantity < 0) FROM raw
  UNION ALL SELECT 'refund_prefix', count(*) FILTER (WHERE starts_with(invoice_no, 'C')) FROM raw
  UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM invoice_lines)
                   - (SELECT count(*) FROM (SELECT DISTINCT invoice_no, stock_code, description, quantity,
                                             invoice_date, unit_price, customer_id, country FROM invoice_lines))
)
SELECT "check", CAST(bad_rows AS BIGINT) AS bad_rows FROM counts
