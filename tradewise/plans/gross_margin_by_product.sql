WITH lines AS (SELECT DISTINCT invoice_detail_id, invoice_id, product_id, qty, coalesce(amount, 0) AS amount,
                      credited_detail_id FROM invoice_lines),
     dated AS (SELECT l.*, invoice_date, c.description AS currency, active, upper(invoice_code[1:3]) AS kind
               FROM lines l JOIN invoices USING (invoice_id) LEFT JOIN currencies c USING (currency_id)),
     back AS (SELECT credited_detail_id AS invoice_detail_id, sum(qty) AS qty, sum(amount) AS amount
              FROM dated WHERE kind = 'CN-' GROUP BY ALL),
     sold AS (SELECT product_id, currency, date_trunc('month', invoice_date)::DATE AS sales_month,
                     greatest(s.qty - coalesce(b.qty, 0), 0) AS qty, s.amount - coalesce(b.amount, 0) AS amount,
                     sum(greatest(s.qty - coalesce(b.qty, 0), 0)) OVER (
                         PARTITION BY product_id ORDER BY invoice_date, invoice_detail_id) AS upto
              FROM dated s LEFT JOIN back b USING (invoice_detail_id)
              WHERE kind = 'SI-' AND active AND product_id IS NOT NULL AND currency IS NOT NULL),
     bought AS (SELECT product_id, currency, qty, amount,
                       sum(qty) OVER (PARTITION BY product_id ORDER BY invoice_date, invoice_detail_id) AS upto
                FROM dated WHERE kind = 'PI-' AND qty > 0 AND product_id IS NOT NULL AND currency IS NOT NULL),
     total AS (SELECT product_id, sum(qty) AS bought FROM bought GROUP BY ALL),
     costs AS (SELECT s.product_id, s.sales_month, b.currency,
                      sum((least(s.upto, b.upto) - greatest(s.upto - s.qty, b.upto - b.qty))::DOUBLE * b.amount / b.qty) AS cost
               FROM sold s JOIN bought b ON s.product_id = b.product_id
                    AND s.upto > b.upto - b.qty AND b.upto > s.upto - s.qty AND s.qty > 0
               GROUP BY ALL),
     sales AS (SELECT product_id, sales_month, currency, sum(qty) AS qty, sum(amount) AS amount,
                      sum(greatest(upto - greatest(upto - qty, coalesce(bought, 0)), 0)) AS uncosted
               FROM sold LEFT JOIN total USING (product_id) GROUP BY ALL)
SELECT product_id, sales_month, currency, coalesce(qty, 0) AS sold_qty, coalesce(amount, 0) AS sales_amount,
       coalesce(cost, 0) AS cost_amount, coalesce(uncosted, 0) AS uncosted_qty
FROM sales FULL JOIN costs USING (product_id, sales_month, currency)
