SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country FROM lines
