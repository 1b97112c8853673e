-- load trade tables: rows read, repeated, quarantined and written per table.
SELECT 'invoices' AS table_name, count(*) AS rows_read, 0::BIGINT AS rows_repeated, 0::BIGINT AS rows_quarantined, count(*) AS rows_written FROM invoices
UNION ALL
SELECT 'invoice_lines' AS table_name, count(*) AS rows_read,
       count(*) - count(DISTINCT invoice_detail_id) AS rows_repeated,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines) l
        WHERE l.invoice_id NOT IN (SELECT invoice_id FROM invoices)) AS rows_quarantined,
       count(DISTINCT invoice_detail_id) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines) l
        WHERE l.invoice_id NOT IN (SELECT invoice_id FROM invoices)) AS rows_written
FROM invoice_lines
UNION ALL
SELECT 'parties' AS table_name, count(*) AS rows_read, 0::BIGINT AS rows_repeated, 0::BIGINT AS rows_quarantined, count(*) AS rows_written FROM parties
UNION ALL
SELECT 'products' AS table_name, count(*) AS rows_read, 0::BIGINT AS rows_repeated, 0::BIGINT AS rows_quarantined, count(*) AS rows_written FROM products
UNION ALL
SELECT 'segments' AS table_name, count(*) AS rows_read, 0::BIGINT AS rows_repeated, 0::BIGINT AS rows_quarantined, count(*) AS rows_written FROM segments
UNION ALL
SELECT 'currencies' AS table_name, count(*) AS rows_read, 0::BIGINT AS rows_repeated, 0::BIGINT AS rows_quarantined, count(*) AS rows_written FROM currencies
UNION ALL
SELECT 'transaction_types' AS table_name, count(*) AS rows_read, 0::BIGINT AS rows_repeated, 0::BIGINT AS rows_quarantined, count(*) AS rows_written FROM transaction_types
UNION ALL
SELECT 'warehouses' AS table_name, count(*) AS rows_read, 0::BIGINT AS rows_repeated, 0::BIGINT AS rows_quarantined, count(*) AS rows_written FROM warehouses
UNION ALL
SELECT 'stock' AS table_name, count(*) AS rows_read, 0::BIGINT AS rows_repeated, 0::BIGINT AS rows_quarantined, count(*) AS rows_written FROM stock
UNION ALL
SELECT 'stock_ledger' AS table_name, count(*) AS rows_read, 0::BIGINT AS rows_repeated, 0::BIGINT AS rows_quarantined, count(*) AS rows_written FROM stock_ledger
