-- sales_by_subcategory: reference result in DuckDB SQL over the tables as views.
SELECT d.sub_category AS Sub_Category, CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales
FROM fact_sales f JOIN dim_product d ON f.product_key = d.product_key
WHERE d.sub_category IS NOT NULL
GROUP BY d.sub_category
ORDER BY Sales DESC, Sub_Category
