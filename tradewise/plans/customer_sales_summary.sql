-- customer sales summary: what the report returns with its default parameters.
WITH cn AS (
  SELECT l.invoice_detail_id AS cl_id, l.credited_detail_id, l.amount AS camt,
         h.total_amount AS nt, h.tax_amount AS nx, h.net_amount AS nn, h.paid_amount AS np
  FROM (SELECT DISTINCT * FROM invoice_lines) l JOIN invoices h ON h.invoice_id = l.invoice_id
  WHERE upper(substr(h.invoice_code,1,3)) = 'CN-' AND l.credited_detail_id IS NOT NULL),
si AS (SELECT * FROM invoices WHERE active AND upper(substr(invoice_code,1,3)) = 'SI-'
       AND invoice_date >= TIMESTAMP '2024-01-01' AND invoice_date <= TIMESTAMP '2024-04-01'),
rows_ AS (
  SELECT si.invoice_id, l.invoice_detail_id, si.vendor_id, p.description AS vendor_name, s.description AS segment,
         si.invoice_code, p.vendor_type AS transaction_type, l.product_id, pr.product_name AS product_group, l.qty,
         l.rate AS unit_rate, c.description AS currency, l.amount - coalesce(cn.camt, 0) AS total_amount, si.invoice_date,
         si.total_amount AS h_total, si.tax_amount AS h_tax, si.net_amount AS h_net, cn.camt, cn.nx, cn.nn
  FROM si JOIN (SELECT DISTINCT * FROM invoice_lines) l ON l.invoice_id = si.invoice_id
  JOIN parties p ON p.vendor_id = si.vendor_id
  JOIN products pr ON pr.product_id = l.product_id
  JOIN segments s ON s.segment_id = l.segment_id
  JOIN currencies c ON c.currency_id = si.currency_id
  LEFT JOIN cn ON cn.credited_detail_id = l.invoice_detail_id)
SELECT vendor_id, vendor_name AS customer_name, count(DISTINCT invoice_id) AS total_invoice, currency,
       sum(h_total) - coalesce(sum(camt), 0) AS total_amount, sum(h_tax) - coalesce(sum(DISTINCT nx), 0) AS total_tax,
       sum(h_net) - coalesce(sum(DISTINCT nn), 0) AS total_net_amount, sum(qty) AS total_quantity
FROM rows_  GROUP BY vendor_id, vendor_name, currency
