, sat AS (
  SELECT description, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(coalesce(sum(quantity * unit_price), 0) AS DOUBLE) AS total_sales
  FROM win WHERE description IS NOT NULL AND quantity >= 0 GROUP BY description
),
sat_best AS (SELECT max(total_quantity) AS best FROM sat),
sat_scored AS (
  SELECT sat.*, CASE WHEN best > 0 THEN least(greatest(CAST(total_quantity AS DOUBLE) / CAST(best AS DOUBLE) * 5.0, 0.0), 5.0) END AS satisfaction_score
  FROM sat, sat_best
)
SELECT description, total_quantity, total_sales, satisfaction_score FROM sat_scored
