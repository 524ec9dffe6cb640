-- Compares all pairs. DuckDB's levenshtein counts bytes, so it only narrows them down for the exact test.
WITH name_words AS (
    SELECT recipient_name, n_rows, unnest(regexp_extract_all(lower(recipient_name), '\pL+')) AS typed
    FROM (SELECT recipient_name, count(*) AS n_rows FROM aid_activities GROUP BY 1)
), strangers AS (
    SELECT * FROM name_words
    WHERE length(typed) >= 5
        AND recipient_name NOT IN (SELECT recipient_name FROM name_words JOIN dictionary_words ON word = typed)
)
SELECT DISTINCT recipient_name, name AS suggestion, gwn, n_rows
FROM strangers JOIN dictionary_words ON levenshtein(typed, word) <= 4
WHERE list_bool_or([
    left(typed, i) = left(word, i) AND (
        substr(typed, i + 2) IN (substr(word, i + 2), substr(word, i + 1)) OR substr(typed, i + 1) = substr(word, i + 2)
    ) FOR i IN range(length(typed) + 1)
])
