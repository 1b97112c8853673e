-- net sales lines: what the report returns with its default parameters.
WITH cn AS (
  SELECT l.invoice_detail_id AS cl_id, l.credited_detail_id, l.amount AS camt,
         h.total_amount AS nt, h.tax_amount AS nx, h.net_amount AS nn, h.paid_amount AS np
  FROM (SELECT DISTINCT * FROM invoice_lines) l JOIN invoices h ON h.invoice_id = l.invoice_id
  WHERE upper(substr(h.invoice_code,1,3)) = 'CN-' AND l.credited_detail_id IS NOT NULL),
sl AS (SELECT DISTINCT l.invoice_detail_id, l.invoice_id, l.amount
       FROM invoice_lines l JOIN invoices i ON i.invoice_id = l.invoice_id WHERE upper(substr(i.invoice_code,1,3)) = 'SI-')
SELECT sl.invoice_detail_id, sl.invoice_id, sl.amount, count(DISTINCT cn.cl_id) AS credit_lines,
       coalesce(sum(cn.camt), 0) AS credited_amount, sl.amount - coalesce(sum(cn.camt), 0) AS net_amount_after_credit
FROM sl LEFT JOIN cn ON cn.credited_detail_id = sl.invoice_detail_id
GROUP BY sl.invoice_detail_id, sl.invoice_id, sl.amount
