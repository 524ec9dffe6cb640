WITH names AS (
    SELECT recipient_name, count(*) AS n_rows FROM aid_activities WHERE recipient_name IS NOT NULL GROUP BY 1
), hits AS (
    SELECT recipient_name, count(DISTINCT gwn) AS n, min(gwn) AS gwn
    FROM (SELECT *, unnest(regexp_extract_all(lower(recipient_name), '\pL+')) AS word FROM names)
    JOIN dictionary_words USING (word) GROUP BY 1
)
SELECT recipient_name,
    CASE WHEN correction_id IS NOT NULL THEN try_cast(new_value AS BIGINT) WHEN n = 1 THEN gwn END AS gwcode,
    CASE WHEN correction_id IS NOT NULL THEN 'override' WHEN n = 1 THEN 'matched' WHEN n > 1 THEN 'ambiguous'
        ELSE 'unmatched' END AS status,
    n_rows
FROM names
LEFT JOIN hits USING (recipient_name)
LEFT JOIN corrections ON rule_name = 'name_to_gwn' AND match_value = recipient_name
