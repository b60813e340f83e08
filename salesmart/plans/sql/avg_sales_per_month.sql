-- avg_sales_per_month: reference result in DuckDB SQL over the tables as views.
WITH m AS (SELECT d.year, d.month, CAST(sum(f.sales) AS DECIMAL(20,2)) AS s
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
GROUP BY d.year, d.month)
SELECT CASE WHEN count(*) > 0 THEN CAST(sum(s) AS DOUBLE) / count(*) END AS avg_monthly_sales FROM m
