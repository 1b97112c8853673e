-- stock movements: what the report returns with its default parameters.
WITH led AS (
  SELECT sl.vendor_id, sl.product_id, pr.product_name, w.description AS warehouse_description, sl.movement_type,
         sum(sl.qty) AS total_in_qty, sum(sl.amount) AS total_amount
  FROM stock_ledger sl JOIN parties p ON p.vendor_id = sl.vendor_id AND p.active
  JOIN products pr ON pr.product_id = sl.product_id JOIN warehouses w ON w.warehouse_id = sl.warehouse_id
  WHERE sl.product_id = 7000000 GROUP BY 1, 2, 3, 4, 5),
ln AS (
  SELECT DISTINCT i.vendor_id, l.invoice_detail_id, i.invoice_date, t.description
  FROM invoices i JOIN invoice_lines l ON l.invoice_id = i.invoice_id
  JOIN transaction_types t ON t.transaction_type_id = i.transaction_type_id
  JOIN segments s ON s.segment_id = l.segment_id)
SELECT ln.invoice_detail_id, led.vendor_id, p.description AS vendor_name, p.vendor_type, led.product_id, led.product_name,
       led.warehouse_description, led.movement_type AS stockmovementtype, led.total_in_qty, ln.invoice_date,
       ln.description, led.total_amount
FROM led JOIN parties p ON p.vendor_id = led.vendor_id JOIN ln ON ln.vendor_id = led.vendor_id
