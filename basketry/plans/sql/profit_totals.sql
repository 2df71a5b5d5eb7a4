SELECT CAST(coalesce(sum(quantity * unit_price), 0) AS DOUBLE) AS total_sales,
       CAST(coalesce(sum(quantity * unit_price * 0.70), 0) AS DOUBLE) AS total_cost,
       CAST(coalesce(sum(quantity * unit_price), 0) - coalesce(sum(quantity * unit_price * 0.70), 0) AS DOUBLE) AS total_profit
FROM win
