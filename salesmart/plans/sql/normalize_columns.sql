-- normalize_columns: reference result in DuckDB SQL over the tables as views.
SELECT file_name, CAST(pos AS INTEGER) AS position, raw_name,
       replace(replace(raw_name, ' ', '_'), '-', '_') AS clean_name
FROM (
  SELECT file_name, unnest(string_split(header_line, ',')) AS raw_name,
         unnest(range(1, len(string_split(header_line, ',')) + 1)) AS pos
  FROM export_files
)
