-- top_customers: reference result in DuckDB SQL over the tables as views.
WITH s AS (SELECT d.customer_id AS a, CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales, count(DISTINCT f.order_id) AS Orders
FROM fact_sales f JOIN dim_customer d ON f.customer_key = d.customer_key
WHERE d.customer_id IS NOT NULL GROUP BY d.customer_id)
SELECT a AS Customer_ID, Sales, Orders FROM s ORDER BY Sales DESC, Customer_ID LIMIT 10
