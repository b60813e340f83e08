-- shared_product_names: reference result in DuckDB SQL over the tables as views.
SELECT product_name, count(DISTINCT product_id) AS product_ids, count(*) AS lines
FROM order_lines WHERE product_name IS NOT NULL AND product_id IS NOT NULL
GROUP BY product_name HAVING count(DISTINCT product_id) >= 2
