, cc AS (SELECT country, CAST(count(*) AS BIGINT) AS line_count FROM win WHERE country IS NOT NULL GROUP BY country)
SELECT cc.country, cc.line_count, g.latitude, g.longitude
FROM cc JOIN gazetteer g ON cc.country = g.country
WHERE g.latitude IS NOT NULL AND g.longitude IS NOT NULL
