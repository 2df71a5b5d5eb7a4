SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
       CAST(count(DISTINCT stock_code) AS BIGINT) AS product_count FROM win
