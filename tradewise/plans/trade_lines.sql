-- trade lines: what the report returns with its default parameters.
SELECT i.vendor_id, p.description AS vendor_name, s.description AS segment, p.vendor_type AS transaction_type,
       l.product_id, pr.product_name AS product_group, l.qty, l.rate AS unit_rate, c.description AS currency,
       coalesce(sum(l.amount), 0) AS total_amount, i.invoice_date
FROM invoices i JOIN (SELECT DISTINCT * FROM invoice_lines) l ON l.invoice_id = i.invoice_id
JOIN parties p ON p.vendor_id = i.vendor_id JOIN products pr ON pr.product_id = l.product_id
JOIN segments s ON s.segment_id = l.segment_id JOIN currencies c ON c.currency_id = i.currency_id
WHERE i.invoice_date >= TIMESTAMP '2024-01-01' AND i.invoice_date <= TIMESTAMP '2024-02-01'
GROUP BY i.vendor_id, p.description, s.description, p.vendor_type, l.product_id, pr.product_name, l.qty, l.rate,
         c.description, i.invoice_date
