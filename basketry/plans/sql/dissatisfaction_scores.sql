, dis AS (
  SELECT description, CAST(sum(quantity) AS BIGINT) AS total_returns,
         CAST(coalesce(sum(quantity * unit_price), 0) AS DOUBLE) AS total_refunds
  FROM win WHERE description IS NOT NULL AND quantity < 0 GROUP BY description
),
dis_best AS (SELECT max(abs(total_returns)) AS best FROM dis),
dis_scored AS (
  SELECT dis.*, CASE WHEN best > 0 THEN least(greatest(CAST(abs(total_returns) AS DOUBLE) / CAST(best AS DOUBLE) * 5.0, 0.0), 5.0) END AS dissatisfaction_score
  FROM dis, dis_best
)
SELECT description, total_returns, total_refunds, dissatisfaction_score FROM dis_scored
