-- new_and_active_customers_by_month: reference result in DuckDB SQL over the tables as views.
WITH m AS (
  SELECT DISTINCT c.customer_id, d.year * 100 + d.month AS ym
  FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
  JOIN dim_date d ON f.order_date_key = d.date_key
  WHERE c.customer_id IS NOT NULL
), first AS (SELECT customer_id, min(ym) AS fym FROM m GROUP BY customer_id)
SELECT CAST(m.ym // 100 AS INTEGER) AS Year, CAST(m.ym % 100 AS INTEGER) AS Month,
       count(*) AS active_customers, count(*) FILTER (WHERE m.ym = first.fym) AS new_customers
FROM m JOIN first USING (customer_id) GROUP BY m.ym ORDER BY Year, Month
