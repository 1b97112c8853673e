-- invoices on day: what the report returns with its default parameters.
SELECT count(DISTINCT invoice_id) AS total_invoices FROM invoices
WHERE upper(substr(invoice_code,1,3)) = 'SI-' AND invoice_date >= TIMESTAMP '2024-12-30' AND invoice_date < TIMESTAMP '2024-12-31'
