-- The workbook rows that resolve to a state of the study, before repeated state-years are settled.
SELECT try_cast(answer AS BIGINT) AS gwcode, e.*
FROM population_estimates e JOIN code_lookups ON rule_name = 'un_to_gwn' AND code = location_code::VARCHAR
WHERE year IS NOT NULL AND gwcode IS NOT NULL AND location_code IN (SELECT un FROM panel_spine)
