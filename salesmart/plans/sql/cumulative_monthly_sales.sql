-- cumulative_monthly_sales: reference result in DuckDB SQL over the tables as views.
WITH m AS (SELECT d.year, d.month, CAST(sum(f.sales) AS DECIMAL(20,2)) AS s
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
GROUP BY d.year, d.month)
SELECT CAST(year AS INTEGER) AS Year, CAST(month AS INTEGER) AS Month, s AS Sales,
       CAST(sum(s) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS year_to_date,
       CAST(sum(s) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS running_total
FROM m ORDER BY Year, Month
