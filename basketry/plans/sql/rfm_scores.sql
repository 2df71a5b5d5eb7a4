, worse AS (SELECT customer_id, recency, frequency, CAST(monetary_exact AS DOUBLE) AS monetary,
                   rank() OVER (ORDER BY recency DESC) - 1 AS r, rank() OVER (ORDER BY frequency) - 1 AS f,
                   rank() OVER (ORDER BY monetary_exact) - 1 AS m, count(*) OVER () AS n FROM rfm_exact)
SELECT customer_id, recency, frequency, monetary, CAST(1 + 5 * r // n AS INT) AS r_score,
       CAST(1 + 5 * f // n AS INT) AS f_score, CAST(1 + 5 * m // n AS INT) AS m_score,
       concat(r_score, f_score, m_score) AS rfm_code
FROM worse
