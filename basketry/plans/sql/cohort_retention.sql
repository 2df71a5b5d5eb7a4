, buys AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month
           FROM win WHERE quantity >= 0 AND customer_id IS NOT NULL),
starts AS (SELECT customer_id, min(month) AS cohort_month FROM buys GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM starts GROUP BY cohort_month),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM buys),
active AS (SELECT cohort_month, month, count(*) AS n FROM buys JOIN starts USING (customer_id) GROUP BY ALL)
SELECT s.cohort_month, m.month, CAST(datediff('month', s.cohort_month, m.month) AS INT) AS months_since, cohort_size,
       coalesce(a.n, 0) AS active_customers, coalesce(a.n, 0) / cohort_size AS retention
FROM sizes s JOIN months m ON m.month > s.cohort_month
LEFT JOIN active a ON a.cohort_month = s.cohort_month AND a.month = m.month
