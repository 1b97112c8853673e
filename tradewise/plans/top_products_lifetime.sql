-- top products lifetime: what the report returns with its default parameters.
SELECT product_name, sum(sold_qty) AS total_sold_quantity FROM products GROUP BY product_name
