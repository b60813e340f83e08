-- customer_id_conflicts: reference result in DuckDB SQL over the tables as views.
WITH v AS (
  SELECT customer_id, customer_name, segment, count(*) AS n
  FROM (SELECT customer_id, CASE WHEN (customer_name IS NULL OR customer_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE customer_name END AS customer_name, CASE WHEN (segment IS NULL OR segment IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE segment END AS segment FROM order_lines WHERE customer_id IS NOT NULL)
  GROUP BY ALL
)
SELECT customer_id, count(*) AS variants, CAST(sum(n) AS BIGINT) AS lines
FROM v GROUP BY customer_id HAVING count(*) >= 2
