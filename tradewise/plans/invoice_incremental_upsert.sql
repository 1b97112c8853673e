-- invoice incremental upsert: what the report returns with its default parameters.
SELECT *, CASE WHEN upper(substr(invoice_code,1,3)) IN ('SI-','PI-','CN-') THEN upper(substr(invoice_code,1,2)) END AS doc_type
FROM invoices
