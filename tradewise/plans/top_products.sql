-- top products: what the report returns with its default parameters.
SELECT pr.product_name, sum(l.qty) AS total_quantity
FROM invoices i JOIN (SELECT DISTINCT * FROM invoice_lines) l ON l.invoice_id = i.invoice_id
JOIN products pr ON pr.product_id = l.product_id
WHERE upper(substr(i.invoice_code,1,3)) = 'SI-' AND i.invoice_date >= TIMESTAMP '2024-01-01' AND i.invoice_date <= TIMESTAMP '2024-02-01' 
GROUP BY pr.product_name
ORDER BY total_quantity DESC, product_name ASC NULLS LAST LIMIT 10
