-- customer product sales: what the report returns with its default parameters.
SELECT l.product_id, pr.product_name, s.description AS warehouse, i.invoice_code,
       sum(l.qty) AS total_quantity_sold, sum(l.amount) AS total_sales_amount
FROM invoices i JOIN parties p ON p.vendor_id = i.vendor_id
JOIN (SELECT DISTINCT * FROM invoice_lines) l ON l.invoice_id = i.invoice_id
JOIN products pr ON pr.product_id = l.product_id JOIN segments s ON s.segment_id = l.segment_id
WHERE i.active AND upper(substr(i.invoice_code,1,3)) = 'SI-' AND i.vendor_id = 3000000
  AND i.invoice_date >= TIMESTAMP '2023-01-01' AND i.invoice_date <= TIMESTAMP '2024-01-01'
GROUP BY 1, 2, 3, 4
