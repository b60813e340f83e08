-- late_lines_by_month: reference result in DuckDB SQL over the tables as views.
WITH l AS (
  SELECT DISTINCT file_name, line_no, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE) END AS od FROM order_lines
), j AS (
  SELECT l.od, date_diff('day', l.od, CAST(e.delivered_at AS DATE)) AS delay
  FROM l JOIN export_files e ON l.file_name = e.file_name WHERE l.od IS NOT NULL
)
SELECT CAST(year(od) AS INTEGER) AS Year, CAST(month(od) AS INTEGER) AS Month, count(*) AS lines,
       count(*) FILTER (WHERE delay > 45) AS late_lines, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM j GROUP BY 1, 2 ORDER BY 1, 2
