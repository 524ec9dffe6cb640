SELECT file_path, line_no,
    CASE WHEN file_path LIKE 'gdp/constant/%' THEN 'Constant' ELSE 'Current' END AS price_basis,
    fields[list_position(header, 'Country or Area')] AS area,
    try_cast(trunc(try_cast(regexp_extract(fields[list_position(header, 'Year')], $NUMBER, 1) AS DOUBLE)) AS INT) AS year,
    fields[list_position(header, 'Item')] AS item,
    try_cast(regexp_extract(fields[list_position(header, 'Value')], $NUMBER, 1) AS DOUBLE) AS amount
FROM csv_records
WHERE file_path LIKE 'gdp/constant/%' OR file_path LIKE 'gdp/current/%'
