SELECT *, try_cast(regexp_extract(cell, $NUMBER, 1) AS DOUBLE) AS as_number, try_cast(trunc(as_number) AS BIGINT) AS as_integer
FROM (SELECT file_name, sheet, row_no, generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS cell FROM sheet_rows)
WHERE cell IS NOT NULL
