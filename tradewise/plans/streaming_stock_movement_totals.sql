-- streaming stock movement totals: what the report returns with its default parameters.
SELECT product_id, warehouse_id, movement_type, count(*) AS movements, sum(qty) AS total_qty,
       sum(amount) AS total_amount FROM stock_ledger GROUP BY 1, 2, 3
