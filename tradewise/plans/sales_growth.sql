-- sales growth: what the report returns with its default parameters.
WITH x AS (
  SELECT year(i.invoice_date) AS y, l.invoice_detail_id FROM invoices i JOIN invoice_lines l ON l.invoice_id = i.invoice_id)
SELECT 2024 AS sales_year, count(DISTINCT CASE WHEN y = 2024 THEN invoice_detail_id END) AS current_year_sales,
       count(DISTINCT CASE WHEN y = 2023 THEN invoice_detail_id END) AS previous_year_sales,
       CASE WHEN count(DISTINCT CASE WHEN y = 2023 THEN invoice_detail_id END) = 0 THEN 100.0
            ELSE (count(DISTINCT CASE WHEN y = 2024 THEN invoice_detail_id END) - count(DISTINCT CASE WHEN y = 2023 THEN invoice_detail_id END)) * 100.0
                 / count(DISTINCT CASE WHEN y = 2023 THEN invoice_detail_id END) END AS sales_growth_percentage
FROM x
