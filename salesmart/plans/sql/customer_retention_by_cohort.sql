WITH months AS (
  SELECT DISTINCT c.customer_id, d.year * 12 + d.month - 1 AS m
  FROM fact_sales f
  JOIN dim_customer c ON f.customer_key = c.customer_key
  JOIN dim_date d ON f.order_date_key = d.date_key
  WHERE c.customer_id IS NOT NULL
), started AS (SELECT customer_id, MIN(m) AS cohort FROM months GROUP BY customer_id),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM started GROUP BY cohort)
SELECT CAST(cohort // 12 AS INTEGER) AS Cohort_Year, CAST(cohort % 12 + 1 AS INTEGER) AS Cohort_Month,
  CAST(m - cohort AS INTEGER) AS months_since, cohort_size, COUNT(*) AS active_customers,
  COUNT(*)::DOUBLE / cohort_size AS retention
FROM months JOIN started USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, m, cohort_size
ORDER BY Cohort_Year, Cohort_Month, months_since
