, returns AS (SELECT customer_id, invoice_no, stock_code, min(invoice_ts) AS return_ts,
                     CAST(-sum(quantity) AS BIGINT) AS returned_units
              FROM win WHERE quantity < 0 AND customer_id IS NOT NULL GROUP BY ALL),
candidates AS (SELECT r.*, p.invoice_no AS purchase_invoice_no, p.invoice_ts AS purchase_ts,
                      row_number() OVER (PARTITION BY r.customer_id, r.invoice_no, r.stock_code
                                         ORDER BY p.invoice_ts DESC NULLS LAST, p.invoice_no) AS place
               FROM returns r LEFT JOIN win p
                 ON p.customer_id = r.customer_id AND p.stock_code = r.stock_code AND p.quantity > 0
                AND p.invoice_no <> r.invoice_no AND p.invoice_ts <= r.return_ts)
SELECT customer_id, invoice_no, stock_code, return_ts, returned_units, purchase_invoice_no, purchase_ts,
       (epoch_us(return_ts) - epoch_us(purchase_ts)) // 86400000000 AS days_to_return
FROM candidates WHERE place = 1
