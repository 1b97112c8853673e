-- credit note audit: what the report returns with its default parameters.
WITH ln AS (SELECT DISTINCT * FROM invoice_lines),
notes AS (SELECT l.* FROM ln l JOIN invoices i ON i.invoice_id = l.invoice_id WHERE upper(substr(i.invoice_code,1,3)) = 'CN-'),
sums AS (SELECT credited_detail_id, sum(amount) AS credited FROM notes GROUP BY 1),
x AS (
  SELECT n.invoice_detail_id, n.invoice_id, n.credited_detail_id,
         CASE WHEN n.credited_detail_id IS NULL THEN 'no_reference'
              WHEN r.invoice_detail_id IS NULL THEN 'unknown_line'
              WHEN NOT coalesce(upper(substr(h.invoice_code,1,3)) = 'SI-', FALSE) THEN 'not_a_sales_line'
              WHEN s.credited > r.amount THEN 'over_credit' END AS problem
  FROM notes n LEFT JOIN ln r ON r.invoice_detail_id = n.credited_detail_id
  LEFT JOIN invoices h ON h.invoice_id = r.invoice_id
  LEFT JOIN sums s ON s.credited_detail_id = n.credited_detail_id)
SELECT * FROM x WHERE problem IS NOT NULL
