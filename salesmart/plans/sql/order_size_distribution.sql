-- order_size_distribution: reference result in DuckDB SQL over the tables as views.
WITH o AS (
  SELECT order_id, count(*) AS n, sum(sales) AS v FROM fact_sales WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT CAST(n AS BIGINT) AS lines_per_order, count(*) AS orders, CAST(sum(v) AS DOUBLE) / count(*) AS avg_order_value
FROM o GROUP BY n ORDER BY lines_per_order
