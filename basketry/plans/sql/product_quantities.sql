SELECT description, CAST(sum(quantity) AS BIGINT) AS quantity
FROM win WHERE description IS NOT NULL GROUP BY description
