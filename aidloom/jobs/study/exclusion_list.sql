WITH names AS (
    SELECT match_value AS country_name FROM corrections WHERE rule_name = 'excluded_name'
), hits AS (
    SELECT country_name,
        CASE WHEN count(DISTINCT iso3c) = 1 THEN min(iso3c) END AS iso3c,
        CASE WHEN count(DISTINCT gwn) = 1 THEN min(gwn) END AS gwn
    FROM (SELECT *, unnest(regexp_extract_all(lower(country_name), '\pL+')) AS word FROM names)
    JOIN dictionary_words USING (word) GROUP BY 1
)
SELECT country_name,
    CASE WHEN i.correction_id IS NULL THEN iso3c ELSE i.new_value END AS iso3,
    CASE WHEN g.correction_id IS NULL THEN gwn ELSE try_cast(g.new_value AS BIGINT) END AS gwcode
FROM names
LEFT JOIN hits USING (country_name)
LEFT JOIN corrections i ON i.rule_name = 'name_to_iso3c' AND i.match_value = country_name
LEFT JOIN corrections g ON g.rule_name = 'name_to_gwn' AND g.match_value = country_name
