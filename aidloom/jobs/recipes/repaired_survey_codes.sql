SELECT row_no, country, year, ccode AS entered_ccode,
    CASE WHEN correction_id IS NULL THEN ccode ELSE try_cast(new_value AS BIGINT) END AS ccode
FROM law_survey
LEFT JOIN corrections ON rule_name = 'survey_code' AND match_value = country
    AND (from_year IS NULL OR year >= from_year) AND (to_year IS NULL OR year <= to_year)
