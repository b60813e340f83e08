-- ship_before_order_lines: reference result in DuckDB SQL over the tables as views.
WITH d AS (
  SELECT DISTINCT file_name, line_no,
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE) END AS od, CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(ship_date, '%d-%m-%Y') AS DATE) END AS sd,
         NOT (order_date IS NULL OR order_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS od_present, NOT (ship_date IS NULL OR ship_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS sd_present
  FROM order_lines
), p AS (
  SELECT file_name, line_no,
         CASE WHEN (od_present AND od IS NULL) OR (sd_present AND sd IS NULL) THEN 'unreadable'
              WHEN od IS NOT NULL AND sd IS NOT NULL AND sd < od THEN 'ship_before_order' END AS problem,
         od, sd
  FROM d
)
SELECT file_name, line_no, problem,
       CASE WHEN problem = 'ship_before_order' THEN CAST(date_diff('day', sd, od) AS INTEGER) END AS days_early
FROM p WHERE problem IS NOT NULL
