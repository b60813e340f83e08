-- sales_by_segment: reference result in DuckDB SQL over the tables as views.
SELECT d.segment AS Segment, CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales
FROM fact_sales f JOIN dim_customer d ON f.customer_key = d.customer_key
WHERE d.segment IS NOT NULL
GROUP BY d.segment
ORDER BY Sales DESC, Segment
