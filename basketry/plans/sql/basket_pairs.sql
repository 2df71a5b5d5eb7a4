, items AS (SELECT DISTINCT invoice_no, description FROM win WHERE quantity >= 0 AND description IS NOT NULL),
sizes AS (SELECT description, count(*) AS n FROM items GROUP BY description),
total AS (SELECT count(DISTINCT invoice_no) AS n FROM items),
pairs AS (SELECT a.description AS product_a, b.description AS product_b, count(*) AS basket_count
          FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.description < b.description
          GROUP BY ALL HAVING count(*) > 10)
SELECT product_a, product_b, basket_count, basket_count / t.n AS support, basket_count / a.n AS confidence_ab,
       basket_count / b.n AS confidence_ba, basket_count / a.n / (b.n / t.n) AS lift
FROM pairs, total t, sizes a, sizes b
WHERE a.description = product_a AND b.description = product_b
