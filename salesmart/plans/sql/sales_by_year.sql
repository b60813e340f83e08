-- sales_by_year: reference result in DuckDB SQL over the tables as views.
SELECT CAST(d.year AS INTEGER) AS Year, CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
GROUP BY d.year ORDER BY Year
