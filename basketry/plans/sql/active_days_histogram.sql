, vals AS (SELECT (epoch_us(max(invoice_ts)) - epoch_us(min(invoice_ts))) // 86400000000 AS v FROM win WHERE customer_id IS NOT NULL GROUP BY customer_id),
st AS (SELECT min(v)::DOUBLE AS lo0, max(v)::DOUBLE AS hi0 FROM vals),
st2 AS (
  SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM st WHERE lo0 IS NOT NULL
),
edges AS (
  SELECT b, lo + b * ((hi - lo) / 30.0) AS bin_lo,
         CASE WHEN b = 29 THEN hi ELSE lo + (b + 1) * ((hi - lo) / 30.0) END AS bin_hi
  FROM st2, range(30) t(b)
)
SELECT CAST(b AS INTEGER) AS bin, bin_lo, bin_hi,
       CAST((SELECT count(*) FROM vals WHERE v >= bin_lo AND (v < bin_hi OR (b = 29 AND v <= bin_hi))) AS BIGINT) AS customer_count
FROM edges
