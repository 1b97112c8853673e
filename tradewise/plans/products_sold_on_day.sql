-- products sold on day: what the report returns with its default parameters.
SELECT count(DISTINCT l.product_id) AS total_products
FROM invoices i JOIN invoice_lines l ON l.invoice_id = i.invoice_id
JOIN segments s ON s.segment_id = l.segment_id JOIN products p ON p.product_id = l.product_id
WHERE upper(substr(i.invoice_code,1,3)) = 'SI-' AND i.invoice_date >= TIMESTAMP '2024-12-30' AND i.invoice_date < TIMESTAMP '2024-12-31'
