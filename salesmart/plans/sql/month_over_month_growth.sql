-- month_over_month_growth: reference result in DuckDB SQL over the tables as views.
WITH m AS (SELECT d.year, d.month, CAST(sum(f.sales) AS DECIMAL(20,2)) AS s
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
GROUP BY d.year, d.month)
SELECT CAST(a.year AS INTEGER) AS Year, CAST(a.month AS INTEGER) AS Month, a.s AS Sales, b.s AS prev_sales,
       CAST(a.s - b.s AS DECIMAL(21,2)) AS change,
       CASE WHEN b.s <> 0 THEN CAST(a.s - b.s AS DOUBLE) * 100.0 / CAST(b.s AS DOUBLE) END AS change_percent
FROM m a LEFT JOIN m b
  ON (a.month = 1 AND b.year = a.year - 1 AND b.month = 12) OR (a.month > 1 AND b.year = a.year AND b.month = a.month - 1)
ORDER BY Year, Month
