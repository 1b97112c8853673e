-- document balances: what the report returns with its default parameters.
SELECT i.invoice_id, i.vendor_id, p.description, c.description AS currency, i.net_amount AS total_amount,
       coalesce(i.paid_amount, 0) AS total_paid_amount, i.net_amount - coalesce(i.paid_amount, 0) AS total_receivables,
       i.invoice_date
FROM invoices i JOIN parties p ON p.vendor_id = i.vendor_id JOIN currencies c ON c.currency_id = i.currency_id
WHERE i.active AND i.invoice_date >= TIMESTAMP '2024-01-01' AND i.invoice_date <= TIMESTAMP '2024-04-01'
