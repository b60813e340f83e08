-- sales_by_order_weekday: reference result in DuckDB SQL over the tables as views.
SELECT CAST(isodow(d.date) AS INTEGER) AS Weekday_No, d.day_of_week AS Day_Of_Week,
       CAST(sum(f.sales) AS DECIMAL(20,2)) AS Sales, count(*) AS lines
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
WHERE d.date IS NOT NULL
GROUP BY 1, 2
ORDER BY Weekday_No, Day_Of_Week
