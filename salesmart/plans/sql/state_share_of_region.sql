-- state_share_of_region: reference result in DuckDB SQL over the tables as views.
WITH s AS (
  SELECT r.region, r.state, CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales
  FROM fact_sales f JOIN dim_region r ON f.region_key = r.region_key
  WHERE r.region IS NOT NULL AND r.state IS NOT NULL GROUP BY 1, 2
)
SELECT region AS Region, state AS State, Sales,
       CASE WHEN sum(Sales) OVER (PARTITION BY region) <> 0
            THEN CAST(Sales AS DOUBLE) * 100.0 / CAST(sum(Sales) OVER (PARTITION BY region) AS DOUBLE) END AS share_percent,
       CAST(row_number() OVER (PARTITION BY region ORDER BY Sales DESC, state) AS INTEGER) AS rank_in_region
FROM s ORDER BY Region, rank_in_region
