SELECT description, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS return_count,
       CAST(count(*) FILTER (WHERE quantity < 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS return_rate
FROM lines WHERE description IS NOT NULL GROUP BY description
