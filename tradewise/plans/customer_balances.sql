-- customer balances: what the report returns with its default parameters.
SELECT i.vendor_id, p.description AS vendor_name, c.description AS currency, sum(i.net_amount) AS total_net_amount,
       count(*) AS total_invoices, sum(i.paid_amount) AS total_paid_amount,
       sum(i.net_amount - i.paid_amount) AS remaining_amount
FROM invoices i JOIN parties p ON p.vendor_id = i.vendor_id JOIN currencies c ON c.currency_id = i.currency_id

WHERE i.active AND upper(trim(p.vendor_type)) = 'SALE'
GROUP BY 1, 2, 3
