-- sales_by_ship_mode: reference result in DuckDB SQL over the tables as views.
WITH s AS (SELECT d.ship_mode AS a, CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales, count(DISTINCT f.order_id) AS Orders
FROM fact_sales f JOIN dim_shipping d ON f.shipping_key = d.shipping_key
WHERE d.ship_mode IS NOT NULL GROUP BY d.ship_mode)
SELECT a AS Ship_Mode, Sales, Orders FROM s ORDER BY Sales DESC, Ship_Mode
