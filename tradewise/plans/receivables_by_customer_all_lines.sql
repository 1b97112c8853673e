-- receivables by customer all lines: what the report returns with its default parameters.
WITH cn AS (
  SELECT l.invoice_detail_id AS cl_id, l.credited_detail_id, l.amount AS camt,
         h.total_amount AS nt, h.tax_amount AS nx, h.net_amount AS nn, h.paid_amount AS np
  FROM (SELECT DISTINCT * FROM invoice_lines) l JOIN invoices h ON h.invoice_id = l.invoice_id
  WHERE upper(substr(h.invoice_code,1,3)) = 'CN-' AND l.credited_detail_id IS NOT NULL),
si AS (SELECT * FROM invoices WHERE active AND upper(substr(invoice_code,1,3)) = 'SI-'),
base AS (
  SELECT si.invoice_id, si.vendor_id, p.description, c.description AS currency, si.total_amount, si.tax_amount,
         si.net_amount, si.paid_amount, cn.camt, cn.nx, cn.nn, cn.np
  FROM si JOIN (SELECT DISTINCT invoice_id, invoice_detail_id FROM invoice_lines) l ON l.invoice_id = si.invoice_id
  JOIN transaction_types tt ON tt.transaction_type_id = si.transaction_type_id
  JOIN parties p ON p.vendor_id = si.vendor_id
  JOIN currencies c ON c.currency_id = si.currency_id
  LEFT JOIN cn ON cn.credited_detail_id = l.invoice_detail_id
  WHERE upper(tt.description) LIKE '%KHI')
SELECT vendor_id, description, count(DISTINCT invoice_id) AS total_invoices, currency,
       sum(total_amount) - coalesce(sum(camt), 0) AS total_amount,
       sum(tax_amount) - coalesce(sum(DISTINCT nx), 0) AS tax_amount,
       sum(net_amount) - coalesce(sum(DISTINCT nn), 0) AS total_net_amount,
       sum(paid_amount - coalesce(np, 0)) AS total_paid_amount,
       sum(net_amount - coalesce(nn, 0)) - sum(paid_amount - coalesce(np, 0)) AS total_receivables_amount
FROM base GROUP BY vendor_id, description, currency
