-- ship_lead_time_by_mode: reference result in DuckDB SQL over the tables as views.
WITH l AS (
  SELECT s.ship_mode, date_diff('day', try_strptime(lpad(CAST(f.order_date_key AS VARCHAR), 8, '0'), '%Y%m%d')::DATE, try_strptime(lpad(CAST(f.ship_date_key AS VARCHAR), 8, '0'), '%Y%m%d')::DATE) AS days
  FROM fact_sales f JOIN dim_shipping s ON f.shipping_key = s.shipping_key
  WHERE s.ship_mode IS NOT NULL
)
SELECT ship_mode AS Ship_Mode, count(*) AS lines, CAST(sum(days) AS DOUBLE) / count(*) AS avg_days,
       CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days
FROM l WHERE days IS NOT NULL GROUP BY ship_mode ORDER BY Ship_Mode
