-- customer_count_segment: reference result in DuckDB SQL over the tables as views.
SELECT segment AS Segment, count(*) AS Customer_Count
FROM dim_customer WHERE segment IS NOT NULL GROUP BY segment ORDER BY Segment
