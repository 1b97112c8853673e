-- product master upsert: what the report returns with its default parameters.
SELECT * FROM products
