-- monthly_sales_by_region: reference result in DuckDB SQL over the tables as views.
SELECT r.region AS Region, CAST(d.year AS INTEGER) AS Year, CAST(d.month AS INTEGER) AS Month,
       CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales
FROM fact_sales f JOIN dim_region r ON f.region_key = r.region_key
JOIN dim_date d ON f.order_date_key = d.date_key
WHERE r.region IS NOT NULL
GROUP BY r.region, d.year, d.month ORDER BY Region, Year, Month
