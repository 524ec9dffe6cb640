-- The values on each soundly quoted line of the current CSV files.
WITH lines AS (
    SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT file_path, string_split(regexp_replace(body, '^\x{FEFF}', ''), chr(10)) AS lines
        FROM current_files WHERE file_path LIKE '%.csv'
    )
)
SELECT file_path, line_no, [
    nullif(nullif(trim(replace(regexp_replace(trim(field, $BLANKS), '^"|"$', '', 'g'), '""', '"'), $BLANKS), ''), 'NA')
    FOR field IN regexp_extract_all(line || ',', '(\s*"(?:[^"]|"")*"\s*|[^",]*),', 1)
] AS fields
FROM lines
WHERE trim(line, $BLANKS) <> '' AND regexp_full_match(line || ',', '((\s*"([^"]|"")*"\s*|[^",]*),)+')
