SELECT row_no, r.ccode, s.country, s.year, known(COLUMNS('^q')) AS "\0",
    CASE r.ccode
        WHEN 679 THEN 678 WHEN 818 THEN 816 WHEN 816 THEN 816 WHEN 342 THEN 345
        WHEN 341 THEN 347 WHEN 348 THEN 341 WHEN 315 THEN 316
        ELSE try_cast(answer AS BIGINT)
    END AS gwcode
FROM law_survey s
JOIN repaired_survey_codes r USING (row_no)
LEFT JOIN code_lookups ON rule_name = 'cown_to_gwn' AND code = r.ccode::VARCHAR
WHERE s.ccode <> 483
