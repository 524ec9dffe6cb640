SELECT iso2c, country, try_cast(answer AS BIGINT) AS gwcode, year,
    CASE WHEN gwcode = 343 THEN 'Europe & Central Asia' WHEN gwcode <> 343 THEN region END AS region,
    CASE WHEN gwcode = 343 THEN 'Upper middle income' WHEN gwcode <> 343 THEN income END AS income,
    population, infant_mortality, life_expectancy
FROM indicator_extract LEFT JOIN code_lookups ON rule_name = 'iso2c_to_gwn' AND code = iso2c
WHERE iso2c IN (SELECT iso2 FROM panel_spine)
