-- streaming daily sales counters: what the report returns with its default parameters.
SELECT CAST(i.invoice_date AS DATE) AS sales_day, count(DISTINCT i.invoice_id) AS sales_invoices,
       count(DISTINCT l.invoice_detail_id) AS sales_lines, count(DISTINCT l.product_id) AS products
FROM invoices i JOIN invoice_lines l ON l.invoice_id = i.invoice_id WHERE upper(substr(i.invoice_code,1,3)) = 'SI-' GROUP BY 1
