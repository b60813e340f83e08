-- kpi_overview: reference result in DuckDB SQL over the tables as views.
WITH k AS (SELECT CAST(coalesce(sum(sales), 0) AS DECIMAL(20,2)) AS total_sales,
       count(DISTINCT order_id) AS total_orders
FROM fact_sales), m AS (SELECT d.year, d.month, CAST(sum(f.sales) AS DECIMAL(20,2)) AS s
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
GROUP BY d.year, d.month),
a AS (SELECT CASE WHEN count(*) > 0 THEN CAST(sum(s) AS DOUBLE) / count(*) END AS avg_monthly_sales FROM m)
SELECT total_sales, total_orders,
       CASE WHEN total_orders > 0 THEN CAST(total_sales AS DOUBLE) / total_orders ELSE 0.0 END AS avg_sales,
       avg_monthly_sales, CAST(500000 AS DOUBLE) AS target_sales,
       least(CAST(total_sales AS DOUBLE) / 500000.0, 1.0) * 100.0 AS progress_percent,
       CAST(total_sales AS DOUBLE) >= 500000.0 AS target_met
FROM k, a
