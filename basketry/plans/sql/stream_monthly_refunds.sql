SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month,
       strftime(date_trunc('month', invoice_ts), '%B %Y') AS month_label,
       CAST(count(*) AS BIGINT) AS refund_count
FROM lines WHERE quantity < 0 AND invoice_ts IS NOT NULL GROUP BY 1, 2
