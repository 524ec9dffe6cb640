SELECT file_path[7:-5] AS list_name, line_no, generate_subscripts(fields, 1)::INT AS column_no,
    unnest(header) AS column_name, unnest(fields) AS cell
FROM csv_records
WHERE regexp_full_match(file_path, 'codes/[^/]+\.csv')
