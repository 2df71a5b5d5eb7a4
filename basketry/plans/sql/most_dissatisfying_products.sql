, sat AS (
  SELECT description, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(coalesce(sum(quantity * unit_price), 0) AS DOUBLE) AS total_sales
  FROM win WHERE description IS NOT NULL AND quantity >= 0 GROUP BY description
),
sat_best AS (SELECT max(total_quantity) AS best FROM sat),
sat_scored AS (
  SELECT sat.*, CASE WHEN best > 0 THEN least(greatest(CAST(total_quantity AS DOUBLE) / CAST(best AS DOUBLE) * 5.0, 0.0), 5.0) END AS satisfaction_score
  FROM sat, sat_best
), dis AS (
  SELECT description, CAST(sum(quantity) AS BIGINT) AS total_returns,
         CAST(coalesce(sum(quantity * unit_price), 0) AS DOUBLE) AS total_refunds
  FROM win WHERE description IS NOT NULL AND quantity < 0 GROUP BY description
),
dis_best AS (SELECT max(abs(total_returns)) AS best FROM dis),
dis_scored AS (
  SELECT dis.*, CASE WHEN best > 0 THEN least(greatest(CAST(abs(total_returns) AS DOUBLE) / CAST(best AS DOUBLE) * 5.0, 0.0), 5.0) END AS dissatisfaction_score
  FROM dis, dis_best
),
fb AS (
  SELECT coalesce(s.description, d.description) AS description,
         coalesce(s.satisfaction_score, 0.0) AS satisfaction_score,
         coalesce(d.dissatisfaction_score, 0.0) AS dissatisfaction_score
  FROM sat_scored s FULL OUTER JOIN dis_scored d ON s.description = d.description
),
ranked AS (SELECT row_number() OVER (ORDER BY dissatisfaction_score DESC, description ASC) AS rk, * FROM fb)
SELECT CAST(rk AS INTEGER) AS rank, description, satisfaction_score, dissatisfaction_score FROM ranked WHERE rk <= 5
