-- sales_by_quarter: reference result in DuckDB SQL over the tables as views.
SELECT 'Q' || CAST(d.quarter AS VARCHAR) || '-' || CAST(d.year AS VARCHAR) AS Quarter_Year,
       CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
GROUP BY d.year, d.quarter
ORDER BY Quarter_Year
