WITH renamed AS (
    SELECT a.* REPLACE (CASE WHEN correction_id IS NULL THEN area ELSE new_value END AS area)
    FROM account_cells a
    SEMI JOIN accounts_without_overlaps USING (file_path, line_no)
    LEFT JOIN corrections ON rule_name = 'gdp_rename' AND match_value = area
), hits AS (
    SELECT area, min(iso3c) AS iso3c
    FROM (SELECT DISTINCT area, unnest(regexp_extract_all(lower(area), '\pL+')) AS word FROM renamed)
    JOIN dictionary_words USING (word) GROUP BY 1 HAVING count(DISTINCT iso3c) = 1
), settled AS (
    SELECT gwcode, year, cell, amount
    FROM renamed
    LEFT JOIN hits USING (area)
    LEFT JOIN corrections ON rule_name = 'name_to_iso3c' AND match_value = area
    JOIN spine_lookup ON iso3 = CASE WHEN correction_id IS NULL THEN iso3c ELSE new_value END
    QUALIFY row_number() OVER (PARTITION BY gwcode, year, cell ORDER BY file_path, line_no) = 1
), wide AS (
    SELECT gwcode, year,
        min(amount) FILTER (cell = 'current_gdp') AS gdp,
        gdp / min(amount) FILTER (cell = 'constant_gdp') AS deflator,
        min(amount) FILTER (cell = 'current_imports') + min(amount) FILTER (cell = 'current_exports') AS trade
    FROM settled GROUP BY 1, 2
)
SELECT w.gwcode, w.year, w.trade / w.gdp AS un_trade_pct_gdp, w.gdp / (w.deflator / base.deflator) AS un_gdp
FROM wide w LEFT JOIN wide base ON base.gwcode = w.gwcode AND base.year = 2023
