-- warehouse product sales: what the report returns with its default parameters.
WITH sold AS (
  SELECT l.product_id, sum(l.qty) AS total_sold_quantity
  FROM invoices i JOIN currencies c ON c.currency_id = i.currency_id
  JOIN (SELECT DISTINCT * FROM invoice_lines) l ON l.invoice_id = i.invoice_id
  WHERE i.invoice_date >= TIMESTAMP '2024-01-01' AND i.invoice_date <= TIMESTAMP '2025-01-01'
  GROUP BY 1)
SELECT pr.product_id, pr.product_code, pr.product_name, s.warehouse_id, w.description AS warehouse_description,
       s.in_qty AS in_quantity, s.out_qty AS out_quantity, s.bal_qty AS balance_quantity,
       pr.last_modification_datetime AS last_change_date, sold.total_sold_quantity
FROM sold JOIN products pr ON pr.product_id = sold.product_id AND pr.active
JOIN stock s ON s.product_id = pr.product_id JOIN warehouses w ON w.warehouse_id = s.warehouse_id
