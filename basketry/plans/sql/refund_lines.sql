SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country FROM win WHERE quantity < 0 OR starts_with(invoice_no, 'C')
