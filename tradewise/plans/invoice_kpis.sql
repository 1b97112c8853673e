-- invoice kpis: what the report returns with its default parameters.
WITH x AS (
  SELECT i.invoice_id, s.description FROM invoices i JOIN invoice_lines l ON l.invoice_id = i.invoice_id
  JOIN segments s ON s.segment_id = l.segment_id
  WHERE upper(substr(i.invoice_code,1,3)) = 'SI-' AND i.invoice_date >= TIMESTAMP '2024-01-01' AND i.invoice_date <= TIMESTAMP '2024-06-30')
SELECT count(DISTINCT CASE WHEN (upper(s.description) LIKE 'AT%' OR upper(s.description) LIKE 'PMP%') THEN invoice_id END) AS compressor_invoices, 0::BIGINT AS electrical_invoices,
       0::BIGINT AS rice_invoices, 0::BIGINT AS khi_invoices, 0::BIGINT AS lhr_invoices, 0::BIGINT AS isl_invoices,
       count(DISTINCT invoice_id) AS total_number_of_invoices
FROM x s
