-- sales_by_region: reference result in DuckDB SQL over the tables as views.
SELECT d.region AS Region, CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales
FROM fact_sales f JOIN dim_region d ON f.region_key = d.region_key
WHERE d.region IS NOT NULL
GROUP BY d.region
ORDER BY Sales DESC, Region
