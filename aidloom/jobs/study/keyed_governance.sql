-- The governance rows that resolve to a state, before repeated state-years are settled.
SELECT CASE
        WHEN cowcode = 679 THEN 678 WHEN cowcode = 315 THEN 316
        WHEN cowcode IN (403, 591, 935, 816, 260) THEN cowcode
        ELSE try_cast(answer AS BIGINT)
    END AS gwcode,
    year, country_id, known(COLUMNS('^v2')) AS "\0"
FROM governance LEFT JOIN code_lookups ON rule_name = 'cown_to_gwn' AND code = cowcode::VARCHAR
WHERE year >= 1980 AND cowcode <> 265 AND gwcode IS NOT NULL
