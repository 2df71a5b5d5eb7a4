, lc AS (
  SELECT description, CAST(count(*) AS BIGINT) AS line_count FROM lines
  WHERE description IS NOT NULL GROUP BY description
),
rc AS (
  SELECT description, CAST(count(*) AS BIGINT) AS return_count FROM lines
  WHERE description IS NOT NULL AND quantity < 0 GROUP BY description
),
rates AS (
  SELECT lc.description, line_count, coalesce(return_count, 0) AS return_count,
         CAST(coalesce(return_count, 0) AS DOUBLE) / CAST(line_count AS DOUBLE) AS return_rate
  FROM lc LEFT JOIN rc ON lc.description = rc.description
),
sig AS (SELECT * FROM rates WHERE line_count > 10 AND return_rate > 0 AND return_rate < 1)
SELECT * FROM rates
