-- stock idle by warehouse: what the report returns with its default parameters.
WITH x AS (
  SELECT l.product_id, pr.product_name, l.segment_id, st.warehouse_id, w.description AS warehouse_description,
         max(i.invoice_date) AS last_invoice_date, st.in_qty, st.out_qty, st.bal_qty,
         pr.last_modification_datetime AS last_change_date
  FROM invoices i JOIN invoice_lines l ON l.invoice_id = i.invoice_id
  JOIN products pr ON pr.product_id = l.product_id AND pr.active AND pr.is_working
  JOIN segments s ON s.segment_id = l.segment_id
  JOIN stock st ON st.product_id = l.product_id JOIN warehouses w ON w.warehouse_id = st.warehouse_id
  GROUP BY l.product_id, pr.product_name, l.segment_id, st.warehouse_id, w.description, st.in_qty, st.out_qty,
           st.bal_qty, pr.last_modification_datetime)
SELECT product_id, product_name, warehouse_id, warehouse_description, last_invoice_date,
       date_diff('day', CAST(last_invoice_date AS DATE), DATE '2024-12-31') AS days_since_last_transaction,
       in_qty AS total_in_qty, out_qty AS total_out_qty, bal_qty AS total_bal_qty, last_change_date,
       CASE WHEN date_diff('day', CAST(last_invoice_date AS DATE), DATE '2024-12-31') <= 60 THEN '0-60 days' WHEN date_diff('day', CAST(last_invoice_date AS DATE), DATE '2024-12-31') <= 120 THEN '61-120 days' WHEN date_diff('day', CAST(last_invoice_date AS DATE), DATE '2024-12-31') <= 180 THEN '121-180 days'
            WHEN date_diff('day', CAST(last_invoice_date AS DATE), DATE '2024-12-31') <= 365 THEN '181-365 days' WHEN date_diff('day', CAST(last_invoice_date AS DATE), DATE '2024-12-31') <= 730 THEN '1-2 years' WHEN date_diff('day', CAST(last_invoice_date AS DATE), DATE '2024-12-31') <= 1095 THEN '2-3 years'
            ELSE '3+ years' END AS days_category
FROM x
