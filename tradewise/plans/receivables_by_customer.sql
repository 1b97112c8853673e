-- receivables by customer: what the report returns with its default parameters.
WITH cn AS (
  SELECT l.invoice_detail_id AS cl_id, l.credited_detail_id, l.amount AS camt,
         h.total_amount AS nt, h.tax_amount AS nx, h.net_amount AS nn, h.paid_amount AS np
  FROM (SELECT DISTINCT * FROM invoice_lines) l JOIN invoices h ON h.invoice_id = l.invoice_id
  WHERE upper(substr(h.invoice_code,1,3)) = 'CN-' AND l.credited_detail_id IS NOT NULL),
si AS (SELECT * FROM invoices WHERE active AND upper(substr(invoice_code,1,3)) = 'SI-'
       AND invoice_date >= TIMESTAMP '2024-01-01' AND invoice_date <= TIMESTAMP '2025-01-01'),
base AS (
  SELECT si.invoice_id, l.invoice_detail_id, si.vendor_id, p.description AS vendor_description,
         c.description AS currency, si.total_amount, si.tax_amount, si.net_amount, si.paid_amount, cn.cl_id,
         coalesce(cn.nt, 0) AS nt, coalesce(cn.nx, 0) AS nx, coalesce(cn.nn, 0) AS nn, coalesce(cn.np, 0) AS np
  FROM si JOIN (SELECT DISTINCT * FROM invoice_lines) l ON l.invoice_id = si.invoice_id
  JOIN parties p ON p.vendor_id = si.vendor_id
  JOIN products pr ON pr.product_id = l.product_id
  JOIN segments s ON s.segment_id = l.segment_id
  JOIN currencies c ON c.currency_id = si.currency_id
  JOIN transaction_types tt ON tt.transaction_type_id = si.transaction_type_id
  LEFT JOIN cn ON cn.credited_detail_id = l.invoice_detail_id
  WHERE TRUE ),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY invoice_detail_id, cl_id NULLS FIRST) AS rn FROM base) WHERE rn = 1)
SELECT vendor_id, vendor_description, count(DISTINCT invoice_id) AS total_invoices, currency,
       sum(total_amount) - sum(nt) AS total_amount, sum(tax_amount) - sum(nx) AS tax_amount,
       sum(net_amount - nn) AS total_net_amount, sum(paid_amount - np) AS total_paid_amount,
       sum(net_amount - nn) - sum(paid_amount - np) AS total_receivables_amount
FROM firsts GROUP BY vendor_id, vendor_description, currency
