-- stock idle by segment: what the report returns with its default parameters.
SELECT l.product_id, pr.product_name, l.segment_id, s.description, max(i.invoice_date) AS last_invoice_date,
       date_diff('day', CAST(max(i.invoice_date) AS DATE), DATE '2024-12-31') AS days_since_last_transaction,
       st.in_qty AS total_in_qty, st.out_qty AS total_out_qty, st.bal_qty AS total_bal_qty
FROM invoices i JOIN invoice_lines l ON l.invoice_id = i.invoice_id
JOIN products pr ON pr.product_id = l.product_id AND pr.active AND pr.is_working
JOIN segments s ON s.segment_id = l.segment_id
JOIN stock st ON st.product_id = l.product_id AND st.bal_qty > 0
GROUP BY l.product_id, pr.product_name, l.segment_id, s.description, st.in_qty, st.out_qty, st.bal_qty
