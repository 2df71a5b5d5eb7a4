, timed AS (SELECT * FROM lines WHERE invoice_ts IS NOT NULL),
sa AS (SELECT max(invoice_ts) AS a FROM timed)
SELECT customer_id, max(invoice_ts) AS last_ts,
       CAST((epoch_us(any_value(a)) - epoch_us(max(invoice_ts))) // 86400000000 AS BIGINT) AS recency,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
       CAST(coalesce(sum(quantity * unit_price), 0) AS DOUBLE) AS monetary
FROM timed, sa WHERE customer_id IS NOT NULL GROUP BY customer_id
