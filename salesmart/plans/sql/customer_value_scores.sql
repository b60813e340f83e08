-- customer_value_scores: reference result in DuckDB SQL over the tables as views.
WITH c AS (SELECT DISTINCT customer_key, customer_id FROM dim_customer WHERE customer_id IS NOT NULL),
s AS (SELECT c.customer_id, CAST(max(d.date) AS DATE) AS last_order_date, count(DISTINCT f.order_id) AS orders,
             CAST(sum(f.sales) AS DECIMAL(20,2)) AS sales
      FROM fact_sales f JOIN c ON f.customer_key = c.customer_key JOIN dim_date d ON f.order_date_key = d.date_key
      GROUP BY c.customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM s
