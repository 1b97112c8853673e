-- export receivables json: what the report returns with its default parameters.
SELECT invoice_id, vendor_id, description, invoice_code, currency, CAST(total_amount AS VARCHAR) AS total_amount, CAST(tax_amount AS VARCHAR) AS tax_amount, CAST(total_net_amount AS VARCHAR) AS total_net_amount, CAST(total_paid_amount AS VARCHAR) AS total_paid_amount, CAST(total_receivables_amount AS VARCHAR) AS total_receivables_amount, strftime(invoice_date, '%Y-%m-%d') AS invoice_date FROM (WITH cn AS (
  SELECT l.invoice_detail_id AS cl_id, l.credited_detail_id, l.amount AS camt,
         h.total_amount AS nt, h.tax_amount AS nx, h.net_amount AS nn, h.paid_amount AS np
  FROM (SELECT DISTINCT * FROM invoice_lines) l JOIN invoices h ON h.invoice_id = l.invoice_id
  WHERE upper(substr(h.invoice_code,1,3)) = 'CN-' AND l.credited_detail_id IS NOT NULL),
si AS (SELECT * FROM invoices WHERE active AND upper(substr(invoice_code,1,3)) = 'SI-' AND invoice_date >= TIMESTAMP '2024-01-01' AND invoice_date <= TIMESTAMP '2024-07-01')
SELECT DISTINCT si.invoice_id, si.vendor_id, p.description, si.invoice_code, c.description AS currency,
       si.total_amount - coalesce(cn.nt, 0) AS total_amount, si.tax_amount - coalesce(cn.nx, 0) AS tax_amount,
       si.net_amount - coalesce(cn.nn, 0) AS total_net_amount, coalesce(si.paid_amount - coalesce(cn.np, 0), 0) AS total_paid_amount,
       si.net_amount - coalesce(cn.nn, 0) - coalesce(si.paid_amount - coalesce(cn.np, 0), 0) AS total_receivables_amount,
       CAST(si.invoice_date AS DATE) AS invoice_date
FROM si JOIN (SELECT DISTINCT * FROM invoice_lines) l ON l.invoice_id = si.invoice_id
  JOIN parties p ON p.vendor_id = si.vendor_id
  JOIN products pr ON pr.product_id = l.product_id
  JOIN segments s ON s.segment_id = l.segment_id
  JOIN currencies c ON c.currency_id = si.currency_id
  LEFT JOIN cn ON cn.credited_detail_id = l.invoice_detail_id
WHERE TRUE )
