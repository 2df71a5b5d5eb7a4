, purchases AS (SELECT customer_id, invoice_no, min(invoice_ts) AS ts FROM win
                WHERE quantity >= 0 AND customer_id IS NOT NULL GROUP BY customer_id, invoice_no),
gaps AS (SELECT customer_id, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY customer_id ORDER BY ts))) // 86400000000
                AS interval_days FROM purchases)
SELECT interval_days, count(*) AS interval_count, count(DISTINCT customer_id) AS customer_count,
       sum(count(*)) OVER (ORDER BY interval_days) / sum(count(*)) OVER () AS cumulative_share
FROM gaps WHERE interval_days IS NOT NULL GROUP BY interval_days
