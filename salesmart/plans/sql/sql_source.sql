-- sql_source: reference result in DuckDB SQL over the tables as views (the default query).
SELECT r.region, d.year, SUM(f.sales) AS sales
FROM fact_sales f
JOIN dim_region r ON f.region_key = r.region_key
JOIN dim_date d ON f.order_date_key = d.date_key
GROUP BY r.region, d.year
