-- receivables total: what the report returns with its default parameters.
WITH cn AS (
  SELECT l.invoice_detail_id AS cl_id, l.credited_detail_id, l.amount AS camt,
         h.total_amount AS nt, h.tax_amount AS nx, h.net_amount AS nn, h.paid_amount AS np
  FROM (SELECT DISTINCT * FROM invoice_lines) l JOIN invoices h ON h.invoice_id = l.invoice_id
  WHERE upper(substr(h.invoice_code,1,3)) = 'CN-' AND l.credited_detail_id IS NOT NULL),
si AS (SELECT * FROM invoices WHERE active AND upper(substr(invoice_code,1,3)) = 'SI-' ),
base AS (
  SELECT si.invoice_id, l.invoice_detail_id, si.net_amount, si.paid_amount, cn.cl_id,
         coalesce(cn.nn, 0) AS nn, coalesce(cn.np, 0) AS np
  FROM si JOIN (SELECT DISTINCT invoice_id, invoice_detail_id FROM invoice_lines) l ON l.invoice_id = si.invoice_id
  
  LEFT JOIN cn ON cn.credited_detail_id = l.invoice_detail_id
  WHERE TRUE ),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY invoice_detail_id, cl_id NULLS FIRST) AS rn FROM base) WHERE rn = 1)
SELECT sum(net_amount - nn) AS total_net_amount,
       sum(net_amount - nn) - sum(paid_amount - np) AS total_receivables_amount
FROM firsts
