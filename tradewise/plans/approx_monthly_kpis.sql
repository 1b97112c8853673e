-- approx monthly kpis: what the report returns with its default parameters.
SELECT year(i.invoice_date) AS sales_year, month(i.invoice_date) AS sales_month,
       CAST(count(DISTINCT i.invoice_id) AS DOUBLE) AS invoices_est, CAST(count(DISTINCT i.vendor_id) AS DOUBLE) AS customers_est,
       CAST(count(DISTINCT l.product_id) AS DOUBLE) AS products_est
FROM invoices i JOIN invoice_lines l ON l.invoice_id = i.invoice_id WHERE upper(substr(i.invoice_code,1,3)) = 'SI-' GROUP BY 1, 2
