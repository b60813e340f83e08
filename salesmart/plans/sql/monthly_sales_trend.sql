-- monthly_sales_trend: reference result in DuckDB SQL over the tables as views.
WITH m AS (SELECT d.year, d.month, CAST(sum(f.sales) AS DECIMAL(20,2)) AS s
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
GROUP BY d.year, d.month)
SELECT CAST(year AS INTEGER) AS Year, CAST(month AS INTEGER) AS Month,
       CAST(month AS VARCHAR) || '-' || CAST(year AS VARCHAR) AS Month_Year, s AS Sales
FROM m ORDER BY Year, Month
