WITH state_years AS (
    SELECT DISTINCT CASE gwcode WHEN 315 THEN 316 WHEN 340 THEN 345 ELSE gwcode END AS gwcode, year
    FROM statehood_years y
    WHERE y.gwcode NOT IN (SELECT gwcode FROM states WHERE microstate) AND y.gwcode NOT IN (265, 680, 713, 31, 80, 835)
), described AS (
    SELECT code AS cown,
        min(answer) FILTER (rule_name = 'cown_to_name') AS country,
        min(answer) FILTER (rule_name = 'cown_to_iso2c') AS iso2,
        min(answer) FILTER (rule_name = 'cown_to_iso3c') AS iso3,
        try_cast(min(answer) FILTER (rule_name = 'cown_to_un') AS BIGINT) AS un,
        min(answer) FILTER (rule_name = 'cown_to_region') AS region,
        min(answer) FILTER (rule_name = 'cown_to_un_region') AS un_region,
        min(answer) FILTER (rule_name = 'cown_to_un_subregion') AS un_subregion
    FROM code_lookups GROUP BY 1
)
SELECT gwcode, year, year - 2000 AS year_c, try_cast(answer AS BIGINT) AS cowcode, described.* EXCLUDE cown
FROM state_years
LEFT JOIN code_lookups ON rule_name = 'gwn_to_cown' AND code = gwcode::VARCHAR
LEFT JOIN described ON cown = answer
WHERE gwcode IN (SELECT gwcode FROM survey_keys EXCEPT SELECT gwcode FROM exclusion_list)
