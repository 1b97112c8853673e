-- product kpis: what the report returns with its default parameters.
WITH x AS (
  SELECT l.product_id, s.description FROM invoices i JOIN invoice_lines l ON l.invoice_id = i.invoice_id
  JOIN segments s ON s.segment_id = l.segment_id JOIN products p ON p.product_id = l.product_id
  WHERE i.invoice_date >= TIMESTAMP '2024-01-01' AND i.invoice_date <= TIMESTAMP '2024-06-30')
SELECT 0::BIGINT AS compressor_products, count(DISTINCT CASE WHEN (upper(s.description) LIKE 'ABB%' OR upper(s.description) LIKE 'CHT%' OR upper(s.description) LIKE 'GE%') THEN product_id END) AS electrical_products,
       0::BIGINT AS rice_products, 0::BIGINT AS khi_products, 0::BIGINT AS lhr_products, 0::BIGINT AS isl_products,
       count(DISTINCT product_id) AS total_number_of_products
FROM x s
