WITH lines AS (SELECT DISTINCT invoice_detail_id, invoice_id, product_id, qty, rate FROM invoice_lines
               WHERE product_id IS NOT NULL),
     dated AS (SELECT l.*, invoice_date, currency_id, active, upper(invoice_code[1:3]) AS kind
               FROM lines l JOIN invoices USING (invoice_id)),
     bought AS (SELECT product_id, currency_id, invoice_date, max({'id': invoice_detail_id, 'rate': rate}) AS line
                FROM dated WHERE kind = 'PI-' AND qty > 0 GROUP BY ALL)
SELECT s.invoice_detail_id, s.product_id, s.invoice_date AS sale_date, s.rate AS sale_rate,
       b.line.id AS purchase_detail_id, b.invoice_date AS purchase_date, b.line.rate AS purchase_rate,
       s.rate < b.line.rate AS below_cost
FROM (SELECT * FROM dated WHERE kind = 'SI-' AND active) s ASOF LEFT JOIN bought b
  ON s.product_id = b.product_id AND s.currency_id = b.currency_id AND s.invoice_date >= b.invoice_date
