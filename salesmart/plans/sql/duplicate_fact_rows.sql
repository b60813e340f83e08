-- duplicate_fact_rows: reference result in DuckDB SQL over the tables as views.
SELECT order_id, order_date_key, ship_date_key, customer_key, product_key, shipping_key, region_key, sales,
       count(*) AS copies
FROM fact_sales GROUP BY ALL HAVING count(*) > 1
