-- top products by month: what the report returns with its default parameters.
WITH g AS (
  SELECT year(i.invoice_date) AS sales_year, month(i.invoice_date) AS sales_month, pr.product_name,
         sum(l.qty) AS total_quantity
  FROM invoices i JOIN (SELECT DISTINCT * FROM invoice_lines) l ON l.invoice_id = i.invoice_id
  JOIN products pr ON pr.product_id = l.product_id WHERE upper(substr(i.invoice_code,1,3)) = 'SI-' GROUP BY 1, 2, 3)
SELECT sales_year, sales_month, product_rank, product_name, total_quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY sales_year, sales_month
                               ORDER BY total_quantity DESC, product_name ASC NULLS LAST) AS product_rank FROM g)
WHERE product_rank <= 10
