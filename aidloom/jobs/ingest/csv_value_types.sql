WITH cells AS (
    SELECT CASE WHEN file_path LIKE 'codes/%' THEN file_path ELSE regexp_replace(file_path, '[^/]*$', '') END AS table_name,
        column_name, fields[list_position(header, column_name)] AS cell, {'file': file_path, 'line_no': line_no} AS place
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM csv_records)
), kinds AS (
    SELECT table_name, column_name, CASE
        WHEN cell IS NULL THEN 'missing'
        WHEN lower(cell) IN ('true', 'false') THEN 'boolean'
        WHEN try_cast(regexp_extract(cell, '^[+-]?[0-9]+$') AS BIGINT) IS NOT NULL THEN 'bigint'
        WHEN regexp_matches(cell, $NUMBER) THEN 'double'
        WHEN try_cast(regexp_extract(cell, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) IS NOT NULL THEN 'date'
        ELSE 'string'
    END AS value_type, count(*) AS n_values, min(place) AS earliest
    FROM cells GROUP BY 1, 2, 3
)
SELECT table_name, column_name, value_type, n_values, earliest.file, earliest.line_no, CASE
    WHEN bool_and(value_type IN ('missing', 'boolean')) OVER of_column THEN 'boolean'
    WHEN bool_and(value_type IN ('missing', 'bigint')) OVER of_column THEN 'bigint'
    WHEN bool_and(value_type IN ('missing', 'bigint', 'double')) OVER of_column THEN 'double'
    WHEN bool_and(value_type IN ('missing', 'date')) OVER of_column THEN 'date'
    ELSE 'string'
END AS column_type
FROM kinds
WINDOW of_column AS (PARTITION BY table_name, column_name)
