-- weekend_sales: reference result in DuckDB SQL over the tables as views.
SELECT CASE WHEN d.is_weekend THEN 'Weekend' ELSE 'Weekday' END AS Type,
       CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
WHERE d.is_weekend IS NOT NULL
GROUP BY 1
ORDER BY Type
