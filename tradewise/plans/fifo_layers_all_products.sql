-- fifo layers all products: what the report returns with its default parameters.
WITH bal AS (SELECT product_id, sum(bal_qty) AS bal_qty FROM stock WHERE bal_qty > 0 GROUP BY 1),
lay AS (
  SELECT l.invoice_detail_id, l.product_id, pr.product_name, i.invoice_date, l.qty, l.amount, c.description AS currency
  FROM invoices i JOIN (SELECT DISTINCT * FROM invoice_lines) l ON l.invoice_id = i.invoice_id
  JOIN products pr ON pr.product_id = l.product_id JOIN currencies c ON c.currency_id = i.currency_id
  WHERE upper(substr(i.invoice_code,1,3)) = 'PI-' ),
r AS (
  SELECT lay.*, bal.bal_qty,
         sum(qty) OVER (PARTITION BY lay.product_id ORDER BY invoice_date DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_qty,
         sum(amount) OVER (PARTITION BY lay.product_id ORDER BY invoice_date DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_amount,
         row_number() OVER (PARTITION BY lay.product_id ORDER BY invoice_date DESC, invoice_detail_id DESC) AS row_num,
         max(invoice_date) OVER (PARTITION BY lay.product_id) AS last_invoice_date
  FROM lay JOIN bal ON bal.product_id = lay.product_id),
kept AS (SELECT * FROM r WHERE (running_qty - qty < bal_qty OR running_qty <= bal_qty) AND (bal_qty > 1 OR row_num = 1))
SELECT invoice_detail_id, product_id, invoice_date, qty, amount, running_qty, running_amount, bal_qty, row_num,
       currency, CAST(running_amount AS DOUBLE) / CAST(bal_qty AS DOUBLE) AS unit_cost,
       date_diff('day', CAST(last_invoice_date AS DATE), DATE '2024-12-31') AS days_since_last_transaction
FROM kept
