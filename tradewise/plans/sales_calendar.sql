-- sales calendar: what the report returns with its default parameters.
SELECT DISTINCT l.invoice_id, l.invoice_detail_id, dayname(i.invoice_date) AS day_of_week, i.invoice_date,
       s.description AS segment_name, l.product_id, l.qty AS quantity, l.net_amount AS total_amount,
       l.net_amount AS total_sales_amount
FROM invoices i JOIN invoice_lines l ON l.invoice_id = i.invoice_id JOIN segments s ON s.segment_id = l.segment_id
WHERE i.invoice_date >= TIMESTAMP '2024-03-01' AND i.invoice_date < TIMESTAMP '2024-04-01'
