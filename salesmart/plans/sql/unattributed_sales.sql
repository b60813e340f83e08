-- unattributed_sales: reference result in DuckDB SQL over the tables as views.
WITH t AS (SELECT sum(sales) AS total FROM fact_sales),
lost AS (
  SELECT 'customer_key' AS column_name, count(*) AS n, sum(f.sales) AS s
  FROM fact_sales f WHERE f.customer_key IS NULL OR f.customer_key NOT IN (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL)
UNION ALL
  SELECT 'product_key' AS column_name, count(*) AS n, sum(f.sales) AS s
  FROM fact_sales f WHERE f.product_key IS NULL OR f.product_key NOT IN (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL)
UNION ALL
  SELECT 'region_key' AS column_name, count(*) AS n, sum(f.sales) AS s
  FROM fact_sales f WHERE f.region_key IS NULL OR f.region_key NOT IN (SELECT region_key FROM dim_region WHERE region_key IS NOT NULL)
UNION ALL
  SELECT 'shipping_key' AS column_name, count(*) AS n, sum(f.sales) AS s
  FROM fact_sales f WHERE f.shipping_key IS NULL OR f.shipping_key NOT IN (SELECT shipping_key FROM dim_shipping WHERE shipping_key IS NOT NULL)
UNION ALL
  SELECT 'order_date_key' AS column_name, count(*) AS n, sum(f.sales) AS s
  FROM fact_sales f WHERE f.order_date_key IS NULL OR f.order_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)
)
SELECT column_name, n AS rows_left_out, CAST(coalesce(s, 0) AS DECIMAL(20,2)) AS sales_left_out,
       CASE WHEN t.total <> 0 THEN CAST(coalesce(s, 0) AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share_of_sales
FROM lost, t
