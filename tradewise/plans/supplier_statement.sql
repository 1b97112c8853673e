-- supplier statement: what the report returns with its default parameters.
WITH h AS (
  SELECT i.*, p.description AS vendor_name FROM invoices i JOIN parties p ON p.vendor_id = i.vendor_id
  WHERE i.active AND upper(substr(i.invoice_code,1,3)) = 'PI-' AND i.vendor_id = 3000001),
x AS (
  SELECT h.vendor_id, h.invoice_id, l.invoice_detail_id, h.invoice_code, h.vendor_name, pr.product_name,
         year(h.invoice_date) AS t_year, month(h.invoice_date) AS t_month, '-' AS currency,
         coalesce(l.net_amount, 0) AS total_detailed_amount, h.tax_amount, h.net_amount AS h_net,
         max(l.invoice_detail_id) OVER (PARTITION BY h.invoice_id) AS last_id
  FROM h LEFT JOIN (SELECT DISTINCT * FROM invoice_lines) l ON l.invoice_id = h.invoice_id
  LEFT JOIN products pr ON pr.product_id = l.product_id)
SELECT vendor_id, invoice_id, invoice_detail_id, invoice_code, vendor_name, product_name, t_year, t_month, currency,
       total_detailed_amount, CASE WHEN invoice_detail_id = last_id THEN tax_amount END AS total_tax_amount,
       CASE WHEN invoice_detail_id = last_id THEN h_net END AS total_paid_amount
FROM x
