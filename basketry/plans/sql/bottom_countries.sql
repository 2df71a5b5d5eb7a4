, cc AS (SELECT country, CAST(count(*) AS BIGINT) AS line_count FROM win WHERE country IS NOT NULL GROUP BY country),
ranked AS (SELECT row_number() OVER (ORDER BY line_count ASC, country ASC) AS rk, * FROM cc)
SELECT CAST(rk AS INTEGER) AS rank, country, line_count FROM ranked WHERE rk <= 5
