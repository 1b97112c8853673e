WITH months AS (SELECT DISTINCT vendor_id, date_trunc('month', invoice_date)::DATE AS month
                FROM invoices WHERE active AND upper(invoice_code[1:3]) = 'SI-'),
     won AS (SELECT *, min(month) OVER (PARTITION BY vendor_id) AS cohort_month FROM months),
     counts AS (SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_later, count(*) AS customers
                FROM won GROUP BY ALL)
SELECT cohort_month, months_later, customers,
       first_value(customers) OVER (PARTITION BY cohort_month ORDER BY months_later) AS cohort_size,
       customers / first_value(customers) OVER (PARTITION BY cohort_month ORDER BY months_later) AS retention
FROM counts
