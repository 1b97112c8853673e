-- supplier balances search: what the report returns with its default parameters.
SELECT i.vendor_id, p.description AS vendor_name, c.description AS currency, sum(i.net_amount) AS total_net_amount,
       count(*) AS total_invoices, sum(i.paid_amount) AS total_paid_amount,
       sum(i.net_amount - i.paid_amount) AS balance_amount
FROM invoices i JOIN parties p ON p.vendor_id = i.vendor_id JOIN currencies c ON c.currency_id = i.currency_id
JOIN transaction_types t ON t.transaction_type_id = i.transaction_type_id
WHERE i.active AND upper(substr(i.invoice_code,1,3)) = 'PI-' AND p.description ILIKE '%traders%'
GROUP BY 1, 2, 3
