-- target_progress: reference result in DuckDB SQL over the tables as views.
WITH k AS (SELECT CAST(coalesce(sum(sales), 0) AS DECIMAL(20,2)) AS total_sales,
       count(DISTINCT order_id) AS total_orders
FROM fact_sales)
SELECT total_sales, CAST(500000 AS DOUBLE) AS target_sales,
       least(CAST(total_sales AS DOUBLE) / 500000.0, 1.0) * 100.0 AS progress_percent,
       CAST(total_sales AS DOUBLE) >= 500000.0 AS target_met
FROM k
