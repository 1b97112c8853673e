-- top products by party type: what the report returns with its default parameters.
SELECT l.product_id, pr.product_name, p.vendor_type AS transaction_type, sum(l.qty) AS total_sold_quantity,
       max(i.invoice_date) AS last_sale_date
FROM invoices i JOIN (SELECT DISTINCT * FROM invoice_lines) l ON l.invoice_id = i.invoice_id
JOIN products pr ON pr.product_id = l.product_id JOIN parties p ON p.vendor_id = i.vendor_id
WHERE upper(trim(p.vendor_type)) = 'PURCHASE'
  AND i.invoice_date >= TIMESTAMP '2024-01-01' AND i.invoice_date <= TIMESTAMP '2024-04-01'
GROUP BY 1, 2, 3
