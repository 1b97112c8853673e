WITH bought AS (SELECT DISTINCT invoice_detail_id, product_id, invoice_date, c.description AS currency, qty,
                       coalesce(amount, 0) AS amount
                FROM invoice_lines JOIN invoices USING (invoice_id) JOIN currencies c USING (currency_id)
                WHERE upper(invoice_code[1:3]) = 'PI-' AND qty > 0),
     held AS (SELECT * FROM stock_snapshots WHERE bal_qty > 0 AND product_id IS NOT NULL),
     wanted AS (SELECT snapshot_date, product_id, sum(bal_qty) AS wanted FROM held GROUP BY ALL),
     layers AS (SELECT snapshot_date, product_id, wanted, currency, qty, amount,
                       sum(qty) OVER (PARTITION BY snapshot_date, product_id
                                      ORDER BY invoice_date DESC, invoice_detail_id DESC) - qty AS newer
                FROM wanted JOIN bought USING (product_id) WHERE invoice_date < snapshot_date + 1),
     kept AS (SELECT snapshot_date, product_id, currency, sum(least(qty, wanted - newer)) AS units,
                     sum(least(qty, wanted - newer)::DOUBLE * amount / qty) AS cost
              FROM layers WHERE newer < wanted GROUP BY ALL),
     covered AS (SELECT snapshot_date, product_id, sum(units) AS units FROM kept GROUP BY ALL),
     owned AS (SELECT * FROM kept UNION ALL
               SELECT snapshot_date, product_id, NULL, wanted - coalesce(units, 0), 0
               FROM wanted LEFT JOIN covered USING (snapshot_date, product_id) WHERE wanted > coalesce(units, 0))
SELECT snapshot_date, warehouse_id, currency, sum(units::DOUBLE * bal_qty / wanted) AS quantity,
       sum(cost * bal_qty / wanted) AS stock_value
FROM owned JOIN held USING (snapshot_date, product_id) JOIN wanted USING (snapshot_date, product_id)
GROUP BY ALL
