, vals AS (SELECT (epoch_us(max(invoice_ts)) - epoch_us(min(invoice_ts))) // 86400000000 AS v FROM win WHERE customer_id IS NOT NULL GROUP BY customer_id),
st AS (SELECT count(*)::DOUBLE AS n, stddev_samp(v) AS sd, min(v)::DOUBLE AS lo, max(v)::DOUBLE AS hi FROM vals),
grid AS (
  SELECT j, lo + j * ((hi - lo) / 199.0) AS x, n, sd * pow(n, -0.2) AS h, lo, hi
  FROM st, range(200) t(j) WHERE sd IS NOT NULL AND sd > 0
)
SELECT CAST(j AS INTEGER) AS point, x,
       sum(exp(-0.5 * pow((x - v) / h, 2))) * (1.0 / sqrt(2.0 * pi())) / (n * h) AS density,
       sum(exp(-0.5 * pow((x - v) / h, 2))) * (1.0 / sqrt(2.0 * pi())) / (n * h) * n * (hi - lo) / 30.0 AS scaled_count
FROM grid, vals GROUP BY j, x, n, h, lo, hi
