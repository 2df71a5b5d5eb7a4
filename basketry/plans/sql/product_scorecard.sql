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
lc AS (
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
sig AS (SELECT * FROM rates WHERE line_count > 10 AND return_rate > 0 AND return_rate < 1),
pp AS (SELECT description,
       CAST(coalesce(sum(quantity * unit_price), 0) AS DOUBLE) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(0.30 * coalesce(sum(quantity * unit_price), 0) AS DOUBLE) AS total_profit,
       CASE WHEN coalesce(sum(quantity * unit_price), 0) = 0 THEN NULL
            ELSE CAST(0.30 * coalesce(sum(quantity * unit_price), 0) AS DOUBLE)
                 / CAST(coalesce(sum(quantity * unit_price), 0) AS DOUBLE) END AS profit_margin
FROM win WHERE description IS NOT NULL GROUP BY description),
pq AS (SELECT description, CAST(sum(quantity) AS BIGINT) AS quantity
FROM win WHERE description IS NOT NULL GROUP BY description)
SELECT pq.description, pq.quantity AS net_quantity, pp.total_sales, pp.total_profit, pp.profit_margin,
       rates.line_count, rates.return_count, rates.return_rate,
       coalesce(fb.satisfaction_score, 0.0) AS satisfaction_score,
       coalesce(fb.dissatisfaction_score, 0.0) AS dissatisfaction_score
FROM pq JOIN pp ON pq.description = pp.description
        JOIN rates ON pq.description = rates.description
        LEFT JOIN fb ON pq.description = fb.description
