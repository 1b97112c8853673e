-- receivables aging by customer: what the report returns with its default parameters.
WITH credit AS (
  SELECT sl.invoice_id, sum(n.net_amount) AS credit
  FROM (SELECT DISTINCT sl.invoice_id, n.invoice_id AS note_id
        FROM (SELECT DISTINCT * FROM invoice_lines) cl
        JOIN invoices n ON n.invoice_id = cl.invoice_id AND upper(substr(n.invoice_code,1,3)) = 'CN-'
        JOIN (SELECT DISTINCT invoice_id, invoice_detail_id FROM invoice_lines) sl ON sl.invoice_detail_id = cl.credited_detail_id) sl
  JOIN invoices n ON n.invoice_id = sl.note_id
  GROUP BY sl.invoice_id),
x AS (
  SELECT i.vendor_id, c.description AS currency,
         i.net_amount - coalesce(cr.credit, 0) - coalesce(i.paid_amount, 0) AS outstanding,
         date_diff('day', CAST(i.invoice_date AS DATE), DATE '2024-12-31') AS d
  FROM invoices i JOIN currencies c ON c.currency_id = i.currency_id LEFT JOIN credit cr ON cr.invoice_id = i.invoice_id
  WHERE i.active AND upper(substr(i.invoice_code,1,3)) = 'SI-' AND i.invoice_date < TIMESTAMP '2025-01-01')
SELECT vendor_id, currency, CASE WHEN d <= 60 THEN '0-60 days' WHEN d <= 120 THEN '61-120 days' WHEN d <= 180 THEN '121-180 days'
            WHEN d <= 365 THEN '181-365 days' WHEN d <= 730 THEN '1-2 years' WHEN d <= 1095 THEN '2-3 years'
            ELSE '3+ years' END AS days_category, count(*) AS invoices, sum(outstanding) AS outstanding_amount
FROM x GROUP BY ALL
