, rw AS (
  SELECT * FROM report_windows
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
),
wl AS (
  SELECT rw.window_id, l.* FROM lines l JOIN rw
    ON l.invoice_ts >= CAST(rw.start_date AS TIMESTAMP) AND l.invoice_ts <= CAST(rw.end_date AS TIMESTAMP)
),
wa AS (SELECT window_id, max(invoice_ts) AS a FROM wl GROUP BY window_id)
SELECT wl.window_id, customer_id,
       CAST((epoch_us(any_value(a)) - epoch_us(max(invoice_ts))) // 86400000000 AS BIGINT) AS recency,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
       CAST(coalesce(sum(quantity * unit_price), 0) AS DOUBLE) AS monetary
FROM wl JOIN wa USING (window_id)
WHERE customer_id IS NOT NULL
GROUP BY wl.window_id, customer_id
