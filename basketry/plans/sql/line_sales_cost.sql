SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country,
       CAST(quantity * unit_price AS DOUBLE) AS sales,
       CAST(quantity * unit_price * 0.70 AS DOUBLE) AS cost
FROM win
