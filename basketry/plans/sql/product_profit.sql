SELECT description,
       CAST(coalesce(sum(quantity * unit_price), 0) AS DOUBLE) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(0.30 * coalesce(sum(quantity * unit_price), 0) AS DOUBLE) AS total_profit,
       CASE WHEN coalesce(sum(quantity * unit_price), 0) = 0 THEN NULL
            ELSE CAST(0.30 * coalesce(sum(quantity * unit_price), 0) AS DOUBLE)
                 / CAST(coalesce(sum(quantity * unit_price), 0) AS DOUBLE) END AS profit_margin
FROM win WHERE description IS NOT NULL GROUP BY description
