-- warehouse product revenue: what the report returns with its default parameters.
WITH g AS (
  SELECT l.product_id, c.description AS currency, sum(l.qty) AS overtime_sold_quantities,
         sum(l.net_amount) AS total_sales_amount, max(l.net_amount) AS max_sales_amount,
         min(l.net_amount) AS min_sales_amount, max(i.last_modification_datetime) AS last_change
  FROM invoices i JOIN (SELECT DISTINCT * FROM invoice_lines) l ON l.invoice_id = i.invoice_id
  JOIN currencies c ON c.currency_id = i.currency_id
  WHERE i.vendor_id IN (SELECT vendor_id FROM parties)
    AND i.invoice_date >= TIMESTAMP '2024-01-01' AND i.invoice_date <= TIMESTAMP '2025-01-01'
  GROUP BY 1, 2)
SELECT pr.product_id, pr.product_code, pr.product_name, pr.description AS product_description, w.warehouse_code,
       w.description AS warehouse_description, s.in_qty AS in_quantity, s.out_qty AS out_quantity,
       s.bal_qty AS balance_quantity, g.last_change, g.overtime_sold_quantities, g.currency, g.total_sales_amount,
       g.max_sales_amount, g.min_sales_amount
FROM g JOIN products pr ON pr.product_id = g.product_id JOIN stock s ON s.product_id = g.product_id
JOIN warehouses w ON w.warehouse_id = s.warehouse_id
