, pq AS (SELECT description, CAST(sum(quantity) AS BIGINT) AS quantity
FROM win WHERE description IS NOT NULL GROUP BY description),
ranked AS (SELECT row_number() OVER (ORDER BY quantity DESC, description ASC) AS rk, * FROM pq)
SELECT CAST(rk AS INTEGER) AS rank, description, quantity FROM ranked WHERE rk <= 5
