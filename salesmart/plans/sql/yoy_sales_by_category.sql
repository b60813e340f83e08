-- yoy_sales_by_category: reference result in DuckDB SQL over the tables as views.
WITH y AS (
  SELECT p.category AS Category, CAST(d.year AS INTEGER) AS Year, CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales
  FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
  JOIN dim_date d ON f.order_date_key = d.date_key
  WHERE p.category IS NOT NULL GROUP BY 1, 2
)
SELECT a.Category, a.Year, a.Sales, b.Sales AS prior_sales,
       CASE WHEN b.Sales <> 0 THEN CAST(a.Sales - b.Sales AS DOUBLE) * 100.0 / CAST(b.Sales AS DOUBLE) END AS growth_percent
FROM y a LEFT JOIN y b ON a.Category = b.Category AND b.Year = a.Year - 1
ORDER BY a.Category, a.Year
