-- export_manifest_check: reference result in DuckDB SQL over the tables as views.
WITH received AS (
  SELECT file_name, count(*) AS lines_received, count(DISTINCT line_no) AS distinct_lines
  FROM order_lines GROUP BY file_name
)
SELECT coalesce(e.file_name, r.file_name) AS file_name,
       coalesce(r.lines_received, 0) AS lines_received,
       coalesce(r.distinct_lines, 0) AS distinct_lines,
       coalesce(r.lines_received, 0) - coalesce(r.distinct_lines, 0) AS repeated_lines,
       CAST(e.declared_rows AS BIGINT) AS declared_rows,
       CASE WHEN e.declared_rows IS NOT NULL THEN coalesce(r.distinct_lines, 0) = e.declared_rows END AS count_matches,
       CASE WHEN e.file_name IS NOT NULL THEN
         list_transform(string_split(e.header_line, ','), lambda x: replace(replace(x, ' ', '_'), '-', '_')) = ['Row_ID', 'Order_ID', 'Order_Date', 'Ship_Date', 'Ship_Mode', 'Customer_ID', 'Customer_Name', 'Segment', 'Country', 'City', 'State', 'Postal_Code', 'Region', 'Product_ID', 'Category', 'Sub_Category', 'Product_Name', 'Sales']
       END AS header_ok
FROM export_files e FULL OUTER JOIN received r ON e.file_name = r.file_name
