-- top_products: reference result in DuckDB SQL over the tables as views.
SELECT d.product_name AS Product_Name, CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales
FROM fact_sales f JOIN dim_product d ON f.product_key = d.product_key
WHERE d.product_name IS NOT NULL
GROUP BY d.product_name
ORDER BY Sales DESC, Product_Name
LIMIT 5
