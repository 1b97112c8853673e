-- header line reconciliation: what the report returns with its default parameters.
WITH g AS (
  SELECT invoice_id, count(*) AS line_count, sum(amount) AS lines_amount
  FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY 1)
SELECT i.invoice_id, i.invoice_code, i.total_amount, g.lines_amount, coalesce(g.line_count, 0) AS line_count,
       i.total_amount - g.lines_amount AS difference
FROM invoices i LEFT JOIN g ON g.invoice_id = i.invoice_id
WHERE coalesce(g.line_count, 0) = 0 OR g.lines_amount IS NULL OR g.lines_amount <> i.total_amount
