WITH baskets AS (
  SELECT DISTINCT f.order_id, p.product_id
  FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
  WHERE p.product_id IS NOT NULL AND f.order_id IS NOT NULL
), held AS (SELECT product_id, COUNT(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL HAVING COUNT(*) >= 2
)
SELECT product_a, product_b, orders_together, x.orders AS orders_a, y.orders AS orders_b,
  orders_together::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM baskets) / (x.orders::DOUBLE * y.orders) AS lift
FROM pairs JOIN held x ON product_a = x.product_id JOIN held y ON product_b = y.product_id
