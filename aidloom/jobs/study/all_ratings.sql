-- The cleaned rows of every download of a ratings page.
WITH hits AS (
    SELECT country, min(iso3c) AS iso3c
    FROM (SELECT DISTINCT country, unnest(regexp_extract_all(lower(country), '\pL+')) AS word FROM rating_rows)
    JOIN dictionary_words USING (word) GROUP BY 1 HAVING count(DISTINCT iso3c) = 1
)
SELECT fetched_at, file_id, row_no, country,
    CASE WHEN correction_id IS NULL THEN iso3c ELSE new_value END AS iso3,
    digits::DOUBLE AS score, rating, rating_rank
FROM rating_rows
JOIN score_digits USING (file_id, row_no)
JOIN ranked_ratings USING (file_id, row_no)
LEFT JOIN hits USING (country)
LEFT JOIN corrections ON rule_name = 'name_to_iso3c' AND match_value = country
WHERE country IS NOT NULL AND country NOT IN (SELECT match_value FROM corrections WHERE rule_name = 'rating_drop')
