-- dimension_key_variants: reference result in DuckDB SQL over the tables as views.
SELECT 'dim_customer' AS table_name, customer_id AS business_id, count(DISTINCT customer_key) AS keys, count(*) AS rows
FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT customer_key) >= 2
UNION ALL
SELECT 'dim_product', product_id, count(DISTINCT product_key), count(*)
FROM dim_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(DISTINCT product_key) >= 2
