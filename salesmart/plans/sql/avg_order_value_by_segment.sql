-- avg_order_value_by_segment: reference result in DuckDB SQL over the tables as views.
WITH s AS (SELECT d.segment AS a, CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales, count(DISTINCT f.order_id) AS Orders
FROM fact_sales f JOIN dim_customer d ON f.customer_key = d.customer_key
WHERE d.segment IS NOT NULL GROUP BY d.segment)
SELECT a AS Segment, Orders, Sales,
       CASE WHEN Orders > 0 THEN CAST(Sales AS DOUBLE) / Orders END AS avg_order_value
FROM s ORDER BY Segment
