-- weekend_share: reference result in DuckDB SQL over the tables as views.
WITH w AS (SELECT CASE WHEN d.is_weekend THEN 'Weekend' ELSE 'Weekday' END AS Type,
       CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
WHERE d.is_weekend IS NOT NULL
GROUP BY 1)
SELECT Type, Sales,
       CASE WHEN sum(Sales) OVER () <> 0
            THEN CAST(round(CAST(Sales AS DECIMAL(38,10)) * 100 / sum(Sales) OVER (), 1) AS DOUBLE) END AS Share_Percent
FROM w
ORDER BY Type
