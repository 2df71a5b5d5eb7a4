SELECT round_even(avg(recency) * 10, 0) / 10 AS avg_recency,
       round_even(avg(frequency) * 100, 0) / 100 AS avg_frequency,
       CAST(round_even(CAST(CAST(CAST(sum(monetary_exact) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_monetary
FROM rfm_exact
