-- null_profile: reference result in DuckDB SQL over the tables as views.
SELECT 'row_id' AS column_name, count(*) FILTER (WHERE row_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS missing_tokens, CAST(0 AS BIGINT) AS padded, count(DISTINCT row_id) AS distinct_values FROM order_lines
UNION ALL
SELECT 'file_name' AS column_name, count(*) FILTER (WHERE file_name IS NULL) AS nulls, count(*) FILTER (WHERE file_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_tokens, count(*) FILTER (WHERE regexp_matches(file_name, '^\s|\s$')) AS padded, count(DISTINCT CASE WHEN file_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN file_name END) AS distinct_values FROM order_lines
UNION ALL
SELECT 'line_no' AS column_name, count(*) FILTER (WHERE line_no IS NULL) AS nulls, CAST(0 AS BIGINT) AS missing_tokens, CAST(0 AS BIGINT) AS padded, count(DISTINCT line_no) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS nulls, count(*) FILTER (WHERE order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_tokens, count(*) FILTER (WHERE regexp_matches(order_id, '^\s|\s$')) AS padded, count(DISTINCT CASE WHEN order_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN order_id END) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL) AS nulls, count(*) FILTER (WHERE order_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_tokens, count(*) FILTER (WHERE regexp_matches(order_date, '^\s|\s$')) AS padded, count(DISTINCT CASE WHEN order_date NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN order_date END) AS distinct_values FROM order_lines
UNION ALL
SELECT 'ship_date' AS column_name, count(*) FILTER (WHERE ship_date IS NULL) AS nulls, count(*) FILTER (WHERE ship_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_tokens, count(*) FILTER (WHERE regexp_matches(ship_date, '^\s|\s$')) AS padded, count(DISTINCT CASE WHEN ship_date NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN ship_date END) AS distinct_values FROM order_lines
UNION ALL
SELECT 'ship_mode' AS column_name, count(*) FILTER (WHERE ship_mode IS NULL) AS nulls, count(*) FILTER (WHERE ship_mode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_tokens, count(*) FILTER (WHERE regexp_matches(ship_mode, '^\s|\s$')) AS padded, count(DISTINCT CASE WHEN ship_mode NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN ship_mode END) AS distinct_values FROM order_lines
UNION ALL
SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(*) FILTER (WHERE customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_tokens, count(*) FILTER (WHERE regexp_matches(customer_id, '^\s|\s$')) AS padded, count(DISTINCT CASE WHEN customer_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN customer_id END) AS distinct_values FROM order_lines
UNION ALL
SELECT 'customer_name' AS column_name, count(*) FILTER (WHERE customer_name IS NULL) AS nulls, count(*) FILTER (WHERE customer_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_tokens, count(*) FILTER (WHERE regexp_matches(customer_name, '^\s|\s$')) AS padded, count(DISTINCT CASE WHEN customer_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN customer_name END) AS distinct_values FROM order_lines
UNION ALL
SELECT 'segment' AS column_name, count(*) FILTER (WHERE segment IS NULL) AS nulls, count(*) FILTER (WHERE segment IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_tokens, count(*) FILTER (WHERE regexp_matches(segment, '^\s|\s$')) AS padded, count(DISTINCT CASE WHEN segment NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN segment END) AS distinct_values FROM order_lines
UNION ALL
SELECT 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS nulls, count(*) FILTER (WHERE country IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_tokens, count(*) FILTER (WHERE regexp_matches(country, '^\s|\s$')) AS padded, count(DISTINCT CASE WHEN country NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN country END) AS distinct_values FROM order_lines
UNION ALL
SELECT 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS nulls, count(*) FILTER (WHERE city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_tokens, count(*) FILTER (WHERE regexp_matches(city, '^\s|\s$')) AS padded, count(DISTINCT CASE WHEN city NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN city END) AS distinct_values FROM order_lines
UNION ALL
SELECT 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS nulls, count(*) FILTER (WHERE state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_tokens, count(*) FILTER (WHERE regexp_matches(state, '^\s|\s$')) AS padded, count(DISTINCT CASE WHEN state NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN state END) AS distinct_values FROM order_lines
UNION ALL
SELECT 'postal_code' AS column_name, count(*) FILTER (WHERE postal_code IS NULL) AS nulls, count(*) FILTER (WHERE postal_code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_tokens, count(*) FILTER (WHERE regexp_matches(postal_code, '^\s|\s$')) AS padded, count(DISTINCT CASE WHEN postal_code NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN postal_code END) AS distinct_values FROM order_lines
UNION ALL
SELECT 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS nulls, count(*) FILTER (WHERE region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_tokens, count(*) FILTER (WHERE regexp_matches(region, '^\s|\s$')) AS padded, count(DISTINCT CASE WHEN region NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN region END) AS distinct_values FROM order_lines
UNION ALL
SELECT 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS nulls, count(*) FILTER (WHERE product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_tokens, count(*) FILTER (WHERE regexp_matches(product_id, '^\s|\s$')) AS padded, count(DISTINCT CASE WHEN product_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN product_id END) AS distinct_values FROM order_lines
UNION ALL
SELECT 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS nulls, count(*) FILTER (WHERE category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_tokens, count(*) FILTER (WHERE regexp_matches(category, '^\s|\s$')) AS padded, count(DISTINCT CASE WHEN category NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN category END) AS distinct_values FROM order_lines
UNION ALL
SELECT 'sub_category' AS column_name, count(*) FILTER (WHERE sub_category IS NULL) AS nulls, count(*) FILTER (WHERE sub_category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_tokens, count(*) FILTER (WHERE regexp_matches(sub_category, '^\s|\s$')) AS padded, count(DISTINCT CASE WHEN sub_category NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN sub_category END) AS distinct_values FROM order_lines
UNION ALL
SELECT 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS nulls, count(*) FILTER (WHERE product_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_tokens, count(*) FILTER (WHERE regexp_matches(product_name, '^\s|\s$')) AS padded, count(DISTINCT CASE WHEN product_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN product_name END) AS distinct_values FROM order_lines
UNION ALL
SELECT 'sales' AS column_name, count(*) FILTER (WHERE sales IS NULL) AS nulls, count(*) FILTER (WHERE sales IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_tokens, count(*) FILTER (WHERE regexp_matches(sales, '^\s|\s$')) AS padded, count(DISTINCT CASE WHEN sales NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN sales END) AS distinct_values FROM order_lines
