-- credit note ratio by customer: what the report returns with its default parameters.
WITH sl AS (
  SELECT DISTINCT l.invoice_detail_id, l.invoice_id, l.amount, i.vendor_id, i.invoice_date
  FROM invoice_lines l JOIN invoices i ON i.invoice_id = l.invoice_id
  WHERE i.active AND upper(substr(i.invoice_code,1,3)) = 'SI-'),
cl AS (
  SELECT DISTINCT l.invoice_detail_id, l.credited_detail_id, l.amount
  FROM invoice_lines l JOIN invoices h ON h.invoice_id = l.invoice_id
  WHERE upper(substr(h.invoice_code,1,3)) = 'CN-' AND l.credited_detail_id IS NOT NULL),
cr AS (SELECT credited_detail_id, sum(amount) AS credited FROM cl GROUP BY 1),
g AS (
  SELECT sl.vendor_id, year(sl.invoice_date) AS sales_year, month(sl.invoice_date) AS sales_month,
         count(DISTINCT sl.invoice_id) AS invoices, sum(sl.amount) AS sales_amount,
         coalesce(sum(cr.credited), 0) AS credited_amount
  FROM sl LEFT JOIN cr ON cr.credited_detail_id = sl.invoice_detail_id
  GROUP BY 1, 2, 3)
SELECT *, CASE WHEN sales_amount <> 0 THEN CAST(credited_amount AS DOUBLE) / CAST(sales_amount AS DOUBLE) END AS credit_ratio
FROM g
