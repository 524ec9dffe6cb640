WITH codes AS (
    SELECT 'cown' AS scheme, cowcode::VARCHAR AS code, count(*) AS n_rows FROM governance GROUP BY 2
    UNION ALL SELECT 'iso2c', iso2c, count(*) FROM indicators_long GROUP BY 2
    UNION ALL SELECT 'iso3c', iso, count(*) FROM disasters GROUP BY 2
), known AS (
    SELECT DISTINCT unnest(['cown', 'iso2c', 'iso3c']) AS scheme, unnest([cown::VARCHAR, iso2c, iso3c]) AS code, true AS listed
    FROM crosswalk WHERE gwn IS NOT NULL
)
SELECT c.scheme, c.code, try_cast(l.answer AS BIGINT) AS gwcode,
    CASE
        WHEN EXISTS (SELECT 1 FROM corrections f WHERE f.rule_name = l.rule_name AND f.match_value = c.code) THEN 'override'
        WHEN l.answer IS NOT NULL THEN 'matched'
        WHEN listed THEN 'ambiguous'
        ELSE 'unmatched'
    END AS status,
    n_rows
FROM codes c
LEFT JOIN known USING (scheme, code)
LEFT JOIN code_lookups l ON l.rule_name = c.scheme || '_to_gwn' AND l.code = c.code
WHERE c.code IS NOT NULL
