-- sales_trends: reference result in DuckDB SQL over the tables as views.
WITH m AS (SELECT d.year, d.month, CAST(sum(f.sales) AS DECIMAL(20,2)) AS s
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
GROUP BY d.year, d.month), q AS (SELECT 'Q' || CAST(d.quarter AS VARCHAR) || '-' || CAST(d.year AS VARCHAR) AS Quarter_Year,
       CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
GROUP BY d.year, d.quarter),
y AS (SELECT d.year, CAST(sum(f.sales) AS DECIMAL(20,2)) AS s
      FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY d.year),
w AS (WITH w AS (SELECT CASE WHEN d.is_weekend THEN 'Weekend' ELSE 'Weekday' END AS Type,
       CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
WHERE d.is_weekend IS NOT NULL
GROUP BY 1)
SELECT Type, Sales,
       CASE WHEN sum(Sales) OVER () <> 0
            THEN CAST(round(CAST(Sales AS DECIMAL(38,10)) * 100 / sum(Sales) OVER (), 1) AS DOUBLE) END AS Share_Percent
FROM w)
SELECT 'monthly' AS view, CAST(month AS VARCHAR) || '-' || CAST(year AS VARCHAR) AS label, s AS Sales,
       CAST(NULL AS DOUBLE) AS Share_Percent FROM m
UNION ALL SELECT 'quarterly', Quarter_Year, Sales, NULL FROM q
UNION ALL SELECT 'yearly', CAST(year AS VARCHAR), s, NULL FROM y
UNION ALL SELECT 'weekday', Type, Sales, Share_Percent FROM w
