-- Holds for pages with closed tags, flat divs and the common character entities; the job handles any page.
WITH tables AS (
    SELECT file_id, file_path, fetched_at, regexp_extract_all(
        regexp_extract(body, '(?s)id="countries-list-container".*?</div>.*?<table[^>]*>(.*?)</table>', 1),
        '(?s)<tr[^>]*>(.*?)</tr>', 1
    ) AS markup
    FROM stored_files WHERE file_path LIKE 'ratings/%'
), texts AS (
    SELECT * EXCLUDE markup, [[
        trim(replace(replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '&#39;', chr(39)), '&amp;', '&'), $BLANKS)
        FOR cell IN regexp_extract_all(line, '(?s)<t[dh][^>]*>(.*?)</t[dh]>', 1)
    ] FOR line IN markup] AS grid
    FROM tables
), numbered AS (
    SELECT *, grid[1] AS header, unnest(grid) AS cells, generate_subscripts(grid, 1) - 1 AS row_no FROM texts
)
SELECT file_id, file_path, fetched_at, row_no::INT AS row_no,
    cells[list_position(header, 'Country')] AS country,
    cells[list_position(header, 'Current rating')] AS rating_text,
    cells[list_position(header, 'Score')] AS score_text
FROM numbered WHERE row_no > 0
