SELECT min(invoice_ts) AS min_ts, max(invoice_ts) AS max_ts,
       CAST(min(invoice_ts) AS DATE) AS default_start, CAST(max(invoice_ts) AS DATE) AS default_end
FROM lines
