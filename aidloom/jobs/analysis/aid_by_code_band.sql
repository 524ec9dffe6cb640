WITH listed AS (
    SELECT list_name, line_no, first(cell ORDER BY column_no) FILTER (column_name = 'code') AS written,
        first(cell ORDER BY column_no) FILTER (column_name = 'name') AS title
    FROM code_lists GROUP BY 1, 2
), bands AS (
    SELECT list_name, first(title ORDER BY line_no) AS band_name,
        try_cast(trunc(try_cast(regexp_extract(written, $NUMBER, 1) AS DECIMAL(38, 9))) AS BIGINT) AS lower_bound
    FROM listed GROUP BY ALL
), coded AS (
    SELECT year, known(usd_commitment_defl) * 1000000 AS dollars, unnest(['sector', 'purpose', 'channel']) AS list_name,
        unnest([sector_code, purpose_code, channel_code])::BIGINT AS code
    FROM aid_activities
)
SELECT c.list_name, lower_bound, year, band_name, count(*) AS n_rows,
    count(code) FILTER (code IS DISTINCT FROM lower_bound) AS n_unlisted, coalesce(sum(dollars), 0) AS commitment
FROM coded c ASOF LEFT JOIN bands b ON c.list_name = b.list_name AND code >= lower_bound
GROUP BY 1, 2, 3, 4
