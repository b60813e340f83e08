-- core_kpis: reference result in DuckDB SQL over the tables as views.
WITH k AS (SELECT CAST(coalesce(sum(sales), 0) AS DECIMAL(20,2)) AS total_sales,
       count(DISTINCT order_id) AS total_orders
FROM fact_sales)
SELECT total_sales, total_orders,
       CASE WHEN total_orders > 0 THEN CAST(total_sales AS DOUBLE) / total_orders ELSE 0.0 END AS avg_sales
FROM k
