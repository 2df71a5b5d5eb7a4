SELECT country, CAST(count(*) AS BIGINT) AS line_count FROM win WHERE country IS NOT NULL GROUP BY country
