-- sales by month: what the report returns with its default parameters.
SELECT month(i.invoice_date) AS sales_month, sum(i.net_amount) AS total_sales
FROM invoices i JOIN (SELECT DISTINCT * FROM invoice_lines) l ON l.invoice_id = i.invoice_id
JOIN segments s ON s.segment_id = l.segment_id
WHERE upper(substr(i.invoice_code,1,3)) = 'SI-' AND year(i.invoice_date) = 2024 GROUP BY 1
