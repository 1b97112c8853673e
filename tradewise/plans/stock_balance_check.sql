-- stock balance check: what the report returns with its default parameters.
SELECT s.product_id, s.warehouse_id, s.in_qty, s.out_qty, s.bal_qty, s.in_qty - s.out_qty AS expected_bal,
       s.bal_qty IS NULL AS bal_missing, coalesce(s.bal_qty <> s.in_qty - s.out_qty, FALSE) AS bal_mismatch,
       p.product_id IS NULL AS unknown_product, w.warehouse_id IS NULL AS unknown_warehouse
FROM stock s LEFT JOIN products p ON p.product_id = s.product_id LEFT JOIN warehouses w ON w.warehouse_id = s.warehouse_id
WHERE s.bal_qty IS NULL OR s.bal_qty <> s.in_qty - s.out_qty OR p.product_id IS NULL OR w.warehouse_id IS NULL
