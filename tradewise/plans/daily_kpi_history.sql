-- daily kpi history: what the report returns with its default parameters.
WITH cn AS (
  SELECT l.invoice_detail_id AS cl_id, l.credited_detail_id, l.amount AS camt,
         h.total_amount AS nt, h.tax_amount AS nx, h.net_amount AS nn, h.paid_amount AS np
  FROM (SELECT DISTINCT * FROM invoice_lines) l JOIN invoices h ON h.invoice_id = l.invoice_id
  WHERE upper(substr(h.invoice_code,1,3)) = 'CN-' AND l.credited_detail_id IS NOT NULL),
si AS (SELECT * FROM invoices WHERE upper(substr(invoice_code,1,3)) = 'SI-'),
inv AS (SELECT CAST(invoice_date AS DATE) AS sales_day, count(DISTINCT invoice_id) AS total_invoices FROM si GROUP BY 1),
prod AS (SELECT CAST(si.invoice_date AS DATE) AS sales_day, count(DISTINCT l.product_id) AS total_products
         FROM si JOIN invoice_lines l ON l.invoice_id = si.invoice_id
         JOIN segments s ON s.segment_id = l.segment_id JOIN products p ON p.product_id = l.product_id GROUP BY 1),
base AS (
  SELECT si.invoice_id, CAST(si.invoice_date AS DATE) AS sales_day, l.invoice_detail_id, si.net_amount, si.paid_amount,
         cn.cl_id, coalesce(cn.nn, 0) AS nn, coalesce(cn.np, 0) AS np
  FROM si JOIN (SELECT DISTINCT invoice_id, invoice_detail_id FROM invoice_lines) l ON l.invoice_id = si.invoice_id
  LEFT JOIN cn ON cn.credited_detail_id = l.invoice_detail_id WHERE si.active),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY invoice_detail_id, cl_id NULLS FIRST) AS rn FROM base) WHERE rn = 1),
money AS (SELECT sales_day, sum(net_amount - nn) AS total_net_amount,
                 sum(net_amount - nn) - sum(paid_amount - np) AS total_receivables_amount FROM firsts GROUP BY 1)
SELECT inv.sales_day, inv.total_invoices, coalesce(prod.total_products, 0) AS total_products,
       money.total_net_amount, money.total_receivables_amount
FROM inv LEFT JOIN prod USING (sales_day) LEFT JOIN money USING (sales_day)
