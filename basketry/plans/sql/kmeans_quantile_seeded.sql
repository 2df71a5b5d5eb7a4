, pts AS (
  SELECT customer_id, CAST(recency AS DOUBLE) AS r, CAST(frequency AS DOUBLE) AS f, monetary AS m,
         CAST(floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / count(*) OVER ()) AS INTEGER) AS band
  FROM rfm
),
c0 AS (
  SELECT band AS cluster,
         CAST(sum(CAST(r AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cr,
         CAST(sum(CAST(f AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cf,
         CAST(sum(CAST(m AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cm
  FROM pts GROUP BY band
),
a0 AS (
  SELECT customer_id, r, f, m,
         arg_min(cluster, [(r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm), cluster]) AS cluster,
         min((r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm)) AS d2
  FROM pts, c0 GROUP BY customer_id, r, f, m
),
n0 AS (
  SELECT cluster,
         CAST(sum(CAST(r AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cr,
         CAST(sum(CAST(f AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cf,
         CAST(sum(CAST(m AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cm
  FROM a0 GROUP BY cluster
),
c1 AS (
  SELECT c0.cluster, coalesce(n0.cr, c0.cr) AS cr, coalesce(n0.cf, c0.cf) AS cf,
         coalesce(n0.cm, c0.cm) AS cm
  FROM c0 LEFT JOIN n0 ON c0.cluster = n0.cluster
),
a1 AS (
  SELECT customer_id, r, f, m,
         arg_min(cluster, [(r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm), cluster]) AS cluster,
         min((r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm)) AS d2
  FROM pts, c1 GROUP BY customer_id, r, f, m
),
n1 AS (
  SELECT cluster,
         CAST(sum(CAST(r AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cr,
         CAST(sum(CAST(f AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cf,
         CAST(sum(CAST(m AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cm
  FROM a1 GROUP BY cluster
),
c2 AS (
  SELECT c1.cluster, coalesce(n1.cr, c1.cr) AS cr, coalesce(n1.cf, c1.cf) AS cf,
         coalesce(n1.cm, c1.cm) AS cm
  FROM c1 LEFT JOIN n1 ON c1.cluster = n1.cluster
),
a2 AS (
  SELECT customer_id, r, f, m,
         arg_min(cluster, [(r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm), cluster]) AS cluster,
         min((r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm)) AS d2
  FROM pts, c2 GROUP BY customer_id, r, f, m
),
n2 AS (
  SELECT cluster,
         CAST(sum(CAST(r AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cr,
         CAST(sum(CAST(f AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cf,
         CAST(sum(CAST(m AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cm
  FROM a2 GROUP BY cluster
),
c3 AS (
  SELECT c2.cluster, coalesce(n2.cr, c2.cr) AS cr, coalesce(n2.cf, c2.cf) AS cf,
         coalesce(n2.cm, c2.cm) AS cm
  FROM c2 LEFT JOIN n2 ON c2.cluster = n2.cluster
),
a3 AS (
  SELECT customer_id, r, f, m,
         arg_min(cluster, [(r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm), cluster]) AS cluster,
         min((r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm)) AS d2
  FROM pts, c3 GROUP BY customer_id, r, f, m
),
n3 AS (
  SELECT cluster,
         CAST(sum(CAST(r AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cr,
         CAST(sum(CAST(f AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cf,
         CAST(sum(CAST(m AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cm
  FROM a3 GROUP BY cluster
),
c4 AS (
  SELECT c3.cluster, coalesce(n3.cr, c3.cr) AS cr, coalesce(n3.cf, c3.cf) AS cf,
         coalesce(n3.cm, c3.cm) AS cm
  FROM c3 LEFT JOIN n3 ON c3.cluster = n3.cluster
),
a4 AS (
  SELECT customer_id, r, f, m,
         arg_min(cluster, [(r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm), cluster]) AS cluster,
         min((r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm)) AS d2
  FROM pts, c4 GROUP BY customer_id, r, f, m
),
n4 AS (
  SELECT cluster,
         CAST(sum(CAST(r AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cr,
         CAST(sum(CAST(f AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cf,
         CAST(sum(CAST(m AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cm
  FROM a4 GROUP BY cluster
),
c5 AS (
  SELECT c4.cluster, coalesce(n4.cr, c4.cr) AS cr, coalesce(n4.cf, c4.cf) AS cf,
         coalesce(n4.cm, c4.cm) AS cm
  FROM c4 LEFT JOIN n4 ON c4.cluster = n4.cluster
),
a5 AS (
  SELECT customer_id, r, f, m,
         arg_min(cluster, [(r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm), cluster]) AS cluster,
         min((r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm)) AS d2
  FROM pts, c5 GROUP BY customer_id, r, f, m
),
n5 AS (
  SELECT cluster,
         CAST(sum(CAST(r AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cr,
         CAST(sum(CAST(f AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cf,
         CAST(sum(CAST(m AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cm
  FROM a5 GROUP BY cluster
),
c6 AS (
  SELECT c5.cluster, coalesce(n5.cr, c5.cr) AS cr, coalesce(n5.cf, c5.cf) AS cf,
         coalesce(n5.cm, c5.cm) AS cm
  FROM c5 LEFT JOIN n5 ON c5.cluster = n5.cluster
),
a6 AS (
  SELECT customer_id, r, f, m,
         arg_min(cluster, [(r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm), cluster]) AS cluster,
         min((r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm)) AS d2
  FROM pts, c6 GROUP BY customer_id, r, f, m
),
n6 AS (
  SELECT cluster,
         CAST(sum(CAST(r AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cr,
         CAST(sum(CAST(f AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cf,
         CAST(sum(CAST(m AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cm
  FROM a6 GROUP BY cluster
),
c7 AS (
  SELECT c6.cluster, coalesce(n6.cr, c6.cr) AS cr, coalesce(n6.cf, c6.cf) AS cf,
         coalesce(n6.cm, c6.cm) AS cm
  FROM c6 LEFT JOIN n6 ON c6.cluster = n6.cluster
),
a7 AS (
  SELECT customer_id, r, f, m,
         arg_min(cluster, [(r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm), cluster]) AS cluster,
         min((r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm)) AS d2
  FROM pts, c7 GROUP BY customer_id, r, f, m
),
n7 AS (
  SELECT cluster,
         CAST(sum(CAST(r AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cr,
         CAST(sum(CAST(f AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cf,
         CAST(sum(CAST(m AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cm
  FROM a7 GROUP BY cluster
),
c8 AS (
  SELECT c7.cluster, coalesce(n7.cr, c7.cr) AS cr, coalesce(n7.cf, c7.cf) AS cf,
         coalesce(n7.cm, c7.cm) AS cm
  FROM c7 LEFT JOIN n7 ON c7.cluster = n7.cluster
),
a8 AS (
  SELECT customer_id, r, f, m,
         arg_min(cluster, [(r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm), cluster]) AS cluster,
         min((r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm)) AS d2
  FROM pts, c8 GROUP BY customer_id, r, f, m
),
n8 AS (
  SELECT cluster,
         CAST(sum(CAST(r AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cr,
         CAST(sum(CAST(f AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cf,
         CAST(sum(CAST(m AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cm
  FROM a8 GROUP BY cluster
),
c9 AS (
  SELECT c8.cluster, coalesce(n8.cr, c8.cr) AS cr, coalesce(n8.cf, c8.cf) AS cf,
         coalesce(n8.cm, c8.cm) AS cm
  FROM c8 LEFT JOIN n8 ON c8.cluster = n8.cluster
),
a9 AS (
  SELECT customer_id, r, f, m,
         arg_min(cluster, [(r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm), cluster]) AS cluster,
         min((r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm)) AS d2
  FROM pts, c9 GROUP BY customer_id, r, f, m
),
n9 AS (
  SELECT cluster,
         CAST(sum(CAST(r AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cr,
         CAST(sum(CAST(f AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cf,
         CAST(sum(CAST(m AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS cm
  FROM a9 GROUP BY cluster
),
c10 AS (
  SELECT c9.cluster, coalesce(n9.cr, c9.cr) AS cr, coalesce(n9.cf, c9.cf) AS cf,
         coalesce(n9.cm, c9.cm) AS cm
  FROM c9 LEFT JOIN n9 ON c9.cluster = n9.cluster
),
a10 AS (
  SELECT customer_id, r, f, m,
         arg_min(cluster, [(r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm), cluster]) AS cluster,
         min((r - cr) * (r - cr) + (f - cf) * (f - cf) + (m - cm) * (m - cm)) AS d2
  FROM pts, c10 GROUP BY customer_id, r, f, m
)
SELECT a10.customer_id, CAST(a10.r AS BIGINT) AS recency, CAST(a10.f AS BIGINT) AS frequency,
       a10.m AS monetary, CAST(cluster AS INTEGER) AS cluster,
       CAST((SELECT sum(CAST(d2 AS DECIMAL(38,6))) FROM a10) AS DOUBLE) AS inertia
FROM a10
