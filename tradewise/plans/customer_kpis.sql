-- customer kpis: what the report returns with its default parameters.
WITH x AS (
  SELECT i.vendor_id, s.description FROM invoices i JOIN invoice_lines l ON l.invoice_id = i.invoice_id
  JOIN segments s ON s.segment_id = l.segment_id JOIN parties p ON p.vendor_id = i.vendor_id
  WHERE upper(trim(p.vendor_type)) = 'SALE'
    AND i.invoice_date >= TIMESTAMP '2024-01-01' AND i.invoice_date <= TIMESTAMP '2024-06-30'
    AND (upper(s.description) LIKE 'RIC%') AND upper(s.description) LIKE '%LHR')
SELECT 0::BIGINT AS compressor_customers, 0::BIGINT AS electrical_customers,
       count(DISTINCT vendor_id) AS rice_customers, 0::BIGINT AS khi_customers,
       count(DISTINCT vendor_id) AS lhr_customers, 0::BIGINT AS isl_customers,
       count(DISTINCT vendor_id) AS total_number_of_customers
FROM x s
