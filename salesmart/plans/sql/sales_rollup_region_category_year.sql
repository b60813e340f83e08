-- sales_rollup_region_category_year: reference result in DuckDB SQL over the tables as views.
WITH j AS (
  SELECT r.region, p.category, d.year, f.sales
  FROM fact_sales f JOIN dim_region r ON f.region_key = r.region_key
  JOIN dim_product p ON f.product_key = p.product_key
  JOIN dim_date d ON f.order_date_key = d.date_key
  WHERE r.region IS NOT NULL AND p.category IS NOT NULL
)
SELECT region AS Region, category AS Category, CAST(year AS INTEGER) AS Year,
       CAST(3 - grouping(region) - grouping(category) - grouping(year) AS INTEGER) AS level,
       CAST(sum(sales) AS DECIMAL(20,2)) AS Sales
FROM j GROUP BY ROLLUP (region, category, year)
