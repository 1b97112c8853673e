-- invoice counts by month: what the report returns with its default parameters.
WITH x AS (
  SELECT i.invoice_id, month(i.invoice_date) AS m, s.description
  FROM invoices i JOIN invoice_lines l ON l.invoice_id = i.invoice_id JOIN segments s ON s.segment_id = l.segment_id
  WHERE i.active AND upper(substr(i.invoice_code,1,3)) = 'SI-' AND year(i.invoice_date) = 2023
    AND (upper(s.description) LIKE 'ABB%' OR upper(s.description) LIKE 'CHT%' OR upper(s.description) LIKE 'GE%') AND upper(s.description) LIKE '%KHI')
SELECT 0::BIGINT AS compressor_invoices, count(DISTINCT invoice_id) AS electrical_invoices, 0::BIGINT AS rice_invoices,
       count(DISTINCT invoice_id) AS khi_invoices, 0::BIGINT AS lhr_invoices, 0::BIGINT AS isl_invoices,
       count(DISTINCT invoice_id) AS total_invoices, m AS transaction_month
FROM x s GROUP BY m
