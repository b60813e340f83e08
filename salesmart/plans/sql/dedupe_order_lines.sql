-- dedupe_order_lines: reference result in DuckDB SQL over the tables as views.
WITH ranked AS (
  SELECT o.*, count(*) OVER (PARTITION BY o.row_id) AS copies,
         row_number() OVER (PARTITION BY o.row_id
                            ORDER BY e.delivered_at IS NULL, e.delivered_at, o.file_name, o.line_no) AS rn
  FROM order_lines o LEFT JOIN export_files e ON o.file_name = e.file_name
)
SELECT row_id, file_name, line_no, order_id, order_date, ship_date, ship_mode, customer_id, customer_name,
       segment, country, city, state, postal_code, region, product_id, category, sub_category, product_name,
       sales, copies
FROM ranked WHERE rn = 1
