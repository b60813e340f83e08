-- rejected_lines_by_file: reference result in DuckDB SQL over the tables as views.
WITH files AS (
  SELECT file_name AS f_name, delivered_at,
         list_transform(string_split(header_line, ','), lambda x: replace(replace(x, ' ', '_'), '-', '_'))
           = ['Row_ID', 'Order_ID', 'Order_Date', 'Ship_Date', 'Ship_Mode', 'Customer_ID', 'Customer_Name', 'Segment', 'Country', 'City', 'State', 'Postal_Code', 'Region', 'Product_ID', 'Category', 'Sub_Category', 'Product_Name', 'Sales'] AS header_ok
  FROM export_files
),
checked AS (
  SELECT o.*, f.delivered_at,
         NOT coalesce(f.header_ok, false) AS bad_header,
         NOT (o.order_date IS NULL OR o.order_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND CASE WHEN regexp_full_match(o.order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(o.order_date, '%d-%m-%Y') AS DATE) END IS NULL AS bad_order_date,
         NOT (o.ship_date IS NULL OR o.ship_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND CASE WHEN regexp_full_match(o.ship_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(o.ship_date, '%d-%m-%Y') AS DATE) END IS NULL AS bad_ship_date,
         NOT (o.sales IS NULL OR o.sales IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND NOT coalesce((regexp_full_match(o.sales, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND abs(TRY_CAST(o.sales AS DECIMAL(38,18))) < 99999999.995), false) AS bad_sales,
         greatest(coalesce(length(o.order_id), 0), coalesce(length(o.order_date), 0), coalesce(length(o.ship_date), 0), coalesce(length(o.ship_mode), 0), coalesce(length(o.customer_id), 0), coalesce(length(o.customer_name), 0), coalesce(length(o.segment), 0), coalesce(length(o.country), 0), coalesce(length(o.city), 0), coalesce(length(o.state), 0), coalesce(length(o.postal_code), 0), coalesce(length(o.region), 0), coalesce(length(o.product_id), 0), coalesce(length(o.category), 0), coalesce(length(o.sub_category), 0), coalesce(length(o.product_name), 0), coalesce(length(o.sales), 0)) > 255 AS too_long
  FROM order_lines o LEFT JOIN files f ON o.file_name = f.f_name
)
SELECT file_name, reason, count(DISTINCT line_no) AS lines, count(*) AS occurrences FROM (
  SELECT file_name, line_no, row_id, 'header' AS reason FROM checked WHERE bad_header
  UNION ALL SELECT file_name, line_no, row_id, 'order_date' FROM checked WHERE bad_order_date
  UNION ALL SELECT file_name, line_no, row_id, 'ship_date' FROM checked WHERE bad_ship_date
  UNION ALL SELECT file_name, line_no, row_id, 'sales' FROM checked WHERE bad_sales
  UNION ALL SELECT file_name, line_no, row_id, 'too_long' FROM checked WHERE too_long
)
GROUP BY file_name, reason
ORDER BY file_name, reason
