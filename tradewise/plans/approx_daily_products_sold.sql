-- approx daily products sold: what the report returns with its default parameters.
SELECT CAST(i.invoice_date AS DATE) AS sales_day, CAST(count(DISTINCT l.product_id) AS DOUBLE) AS products_est
FROM invoices i JOIN invoice_lines l ON l.invoice_id = i.invoice_id WHERE upper(substr(i.invoice_code,1,3)) = 'SI-' AND l.product_id IS NOT NULL GROUP BY 1
