-- calendar_gap_check: reference result in DuckDB SQL over the tables as views.
WITH span AS (SELECT min(date) AS lo, max(date) AS hi FROM dim_date),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
keys AS (
  SELECT k, count(*) AS n FROM (
    SELECT DISTINCT rid, k FROM (
      SELECT row_number() OVER () AS rid, order_date_key, ship_date_key FROM fact_sales
    ) UNPIVOT (k FOR c IN (order_date_key, ship_date_key))
  ) GROUP BY k
)
SELECT day, 'missing_day' AS kind, CAST(0 AS BIGINT) AS fact_rows FROM days
WHERE day NOT IN (SELECT date FROM dim_date WHERE date IS NOT NULL)
UNION ALL
SELECT try_strptime(lpad(CAST(k AS VARCHAR), 8, '0'), '%Y%m%d')::DATE AS day, 'fact_outside', CAST(n AS BIGINT) FROM keys
WHERE try_strptime(lpad(CAST(k AS VARCHAR), 8, '0'), '%Y%m%d')::DATE IS NOT NULL AND k NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)
