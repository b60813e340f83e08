-- load_star: reference result in DuckDB SQL over the tables as views.
SELECT 'dim_customer' AS table_name, count(*) AS row_count, count(DISTINCT customer_key) AS distinct_keys FROM dim_customer
UNION ALL
SELECT 'dim_product' AS table_name, count(*) AS row_count, count(DISTINCT product_key) AS distinct_keys FROM dim_product
UNION ALL
SELECT 'dim_shipping' AS table_name, count(*) AS row_count, count(DISTINCT shipping_key) AS distinct_keys FROM dim_shipping
UNION ALL
SELECT 'dim_region' AS table_name, count(*) AS row_count, count(DISTINCT region_key) AS distinct_keys FROM dim_region
UNION ALL
SELECT 'dim_date' AS table_name, count(*) AS row_count, count(DISTINCT date_key) AS distinct_keys FROM dim_date
UNION ALL
SELECT 'fact_sales' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_keys FROM fact_sales
