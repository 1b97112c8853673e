WITH items AS (SELECT DISTINCT invoice_id, product_id FROM invoices JOIN invoice_lines USING (invoice_id)
               WHERE active AND upper(invoice_code[1:3]) = 'SI-' AND product_id IS NOT NULL),
     counts AS (SELECT product_id, count(*) AS invoices FROM items GROUP BY product_id),
     pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS invoices_together
               FROM items a JOIN items b USING (invoice_id) WHERE a.product_id < b.product_id
               GROUP BY ALL HAVING count(*) >= 2)
SELECT product_a, product_b, invoices_together, a.invoices AS invoices_a, b.invoices AS invoices_b,
       invoices_together * (SELECT count(DISTINCT invoice_id) FROM items)::DOUBLE / (a.invoices * b.invoices) AS lift
FROM pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
