-- sales_by_category: reference result in DuckDB SQL over the tables as views.
SELECT d.category AS Category, CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales
FROM fact_sales f JOIN dim_product d ON f.product_key = d.product_key
WHERE d.category IS NOT NULL
GROUP BY d.category
ORDER BY Sales DESC, Category
