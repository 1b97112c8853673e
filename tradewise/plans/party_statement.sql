-- party statement: what the report returns with its default parameters.
SELECT i.vendor_id, i.invoice_id, l.invoice_detail_id, p.description AS vendor_name, pr.product_name,
       year(i.invoice_date) AS t_year, month(i.invoice_date) AS t_month, c.description AS currency,
       coalesce(l.net_amount, 0) AS total_detailed_amount, coalesce(i.paid_amount, 0) AS total_paid_amount
FROM invoices i JOIN parties p ON p.vendor_id = i.vendor_id
LEFT JOIN (SELECT DISTINCT * FROM invoice_lines) l ON l.invoice_id = i.invoice_id
LEFT JOIN products pr ON pr.product_id = l.product_id LEFT JOIN currencies c ON c.currency_id = i.currency_id
WHERE i.active AND i.vendor_id = 3000000
