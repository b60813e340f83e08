-- top_products_per_category: reference result in DuckDB SQL over the tables as views.
WITH s AS (
  SELECT p.category, p.product_name, CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales
  FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
  WHERE p.category IS NOT NULL AND p.product_name IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY Sales DESC, product_name) AS rk FROM s
)
SELECT category AS Category, CAST(rk AS INTEGER) AS rank_in_category, product_name AS Product_Name, Sales
FROM r WHERE rk <= 3 ORDER BY Category, rank_in_category
