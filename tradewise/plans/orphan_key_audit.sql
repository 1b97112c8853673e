-- orphan key audit: what the report returns with its default parameters.
SELECT 'invoices.vendor_id->parties' AS reference, count(*) AS rows_checked,
       count(*) FILTER (WHERE s.vendor_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE s.vendor_id IS NOT NULL AND s.vendor_id NOT IN (SELECT vendor_id FROM parties WHERE vendor_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT s.vendor_id) FILTER (WHERE s.vendor_id IS NOT NULL AND s.vendor_id NOT IN (SELECT vendor_id FROM parties WHERE vendor_id IS NOT NULL)) AS distinct_orphan_keys
FROM invoices s
UNION ALL
SELECT 'invoices.currency_id->currencies' AS reference, count(*) AS rows_checked,
       count(*) FILTER (WHERE s.currency_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE s.currency_id IS NOT NULL AND s.currency_id NOT IN (SELECT currency_id FROM currencies WHERE currency_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT s.currency_id) FILTER (WHERE s.currency_id IS NOT NULL AND s.currency_id NOT IN (SELECT currency_id FROM currencies WHERE currency_id IS NOT NULL)) AS distinct_orphan_keys
FROM invoices s
UNION ALL
SELECT 'invoices.transaction_type_id->transaction_types' AS reference, count(*) AS rows_checked,
       count(*) FILTER (WHERE s.transaction_type_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE s.transaction_type_id IS NOT NULL AND s.transaction_type_id NOT IN (SELECT transaction_type_id FROM transaction_types WHERE transaction_type_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT s.transaction_type_id) FILTER (WHERE s.transaction_type_id IS NOT NULL AND s.transaction_type_id NOT IN (SELECT transaction_type_id FROM transaction_types WHERE transaction_type_id IS NOT NULL)) AS distinct_orphan_keys
FROM invoices s
UNION ALL
SELECT 'invoice_lines.invoice_id->invoices' AS reference, count(*) AS rows_checked,
       count(*) FILTER (WHERE s.invoice_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE s.invoice_id IS NOT NULL AND s.invoice_id NOT IN (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT s.invoice_id) FILTER (WHERE s.invoice_id IS NOT NULL AND s.invoice_id NOT IN (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL)) AS distinct_orphan_keys
FROM (SELECT DISTINCT * FROM invoice_lines) s
UNION ALL
SELECT 'invoice_lines.product_id->products' AS reference, count(*) AS rows_checked,
       count(*) FILTER (WHERE s.product_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE s.product_id IS NOT NULL AND s.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT s.product_id) FILTER (WHERE s.product_id IS NOT NULL AND s.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS distinct_orphan_keys
FROM (SELECT DISTINCT * FROM invoice_lines) s
UNION ALL
SELECT 'invoice_lines.segment_id->segments' AS reference, count(*) AS rows_checked,
       count(*) FILTER (WHERE s.segment_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE s.segment_id IS NOT NULL AND s.segment_id NOT IN (SELECT segment_id FROM segments WHERE segment_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT s.segment_id) FILTER (WHERE s.segment_id IS NOT NULL AND s.segment_id NOT IN (SELECT segment_id FROM segments WHERE segment_id IS NOT NULL)) AS distinct_orphan_keys
FROM (SELECT DISTINCT * FROM invoice_lines) s
UNION ALL
SELECT 'invoice_lines.credited_detail_id->invoice_lines' AS reference, count(*) AS rows_checked,
       count(*) FILTER (WHERE s.credited_detail_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE s.credited_detail_id IS NOT NULL AND s.credited_detail_id NOT IN (SELECT invoice_detail_id FROM invoice_lines WHERE invoice_detail_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT s.credited_detail_id) FILTER (WHERE s.credited_detail_id IS NOT NULL AND s.credited_detail_id NOT IN (SELECT invoice_detail_id FROM invoice_lines WHERE invoice_detail_id IS NOT NULL)) AS distinct_orphan_keys
FROM (SELECT DISTINCT * FROM invoice_lines) s
UNION ALL
SELECT 'stock.product_id->products' AS reference, count(*) AS rows_checked,
       count(*) FILTER (WHERE s.product_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE s.product_id IS NOT NULL AND s.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT s.product_id) FILTER (WHERE s.product_id IS NOT NULL AND s.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS distinct_orphan_keys
FROM stock s
UNION ALL
SELECT 'stock.warehouse_id->warehouses' AS reference, count(*) AS rows_checked,
       count(*) FILTER (WHERE s.warehouse_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE s.warehouse_id IS NOT NULL AND s.warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT s.warehouse_id) FILTER (WHERE s.warehouse_id IS NOT NULL AND s.warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL)) AS distinct_orphan_keys
FROM stock s
UNION ALL
SELECT 'stock_ledger.vendor_id->parties' AS reference, count(*) AS rows_checked,
       count(*) FILTER (WHERE s.vendor_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE s.vendor_id IS NOT NULL AND s.vendor_id NOT IN (SELECT vendor_id FROM parties WHERE vendor_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT s.vendor_id) FILTER (WHERE s.vendor_id IS NOT NULL AND s.vendor_id NOT IN (SELECT vendor_id FROM parties WHERE vendor_id IS NOT NULL)) AS distinct_orphan_keys
FROM stock_ledger s
UNION ALL
SELECT 'stock_ledger.product_id->products' AS reference, count(*) AS rows_checked,
       count(*) FILTER (WHERE s.product_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE s.product_id IS NOT NULL AND s.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT s.product_id) FILTER (WHERE s.product_id IS NOT NULL AND s.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS distinct_orphan_keys
FROM stock_ledger s
UNION ALL
SELECT 'stock_ledger.warehouse_id->warehouses' AS reference, count(*) AS rows_checked,
       count(*) FILTER (WHERE s.warehouse_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE s.warehouse_id IS NOT NULL AND s.warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT s.warehouse_id) FILTER (WHERE s.warehouse_id IS NOT NULL AND s.warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL)) AS distinct_orphan_keys
FROM stock_ledger s
