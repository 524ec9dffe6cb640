-- Every translation of a code between two schemes: the correction, or else the dictionary's only answer.
WITH cells AS (
    UNPIVOT (SELECT name AS entry, COLUMNS(* EXCLUDE name_words)::VARCHAR FROM crosswalk)
    ON COLUMNS(* EXCLUDE entry) INTO NAME scheme VALUE code
), answers AS (
    SELECT rule_name, match_value AS code, new_value AS answer, [0, correction_id] AS precedence
    FROM corrections
    UNION ALL
    SELECT a.scheme || '_to_' || b.scheme, a.code, CASE WHEN count(DISTINCT b.code) = 1 THEN min(b.code) END, [1]
    FROM cells a JOIN cells b USING (entry)
    GROUP BY 1, 2
)
SELECT rule_name, code, answer
FROM answers
QUALIFY row_number() OVER (PARTITION BY rule_name, code ORDER BY precedence) = 1
