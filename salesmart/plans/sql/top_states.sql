-- top_states: reference result in DuckDB SQL over the tables as views.
SELECT d.state AS State, CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales
FROM fact_sales f JOIN dim_region d ON f.region_key = d.region_key
WHERE d.state IS NOT NULL
GROUP BY d.state
ORDER BY Sales DESC, State
LIMIT 5
