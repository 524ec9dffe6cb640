WITH workbooks AS (
    SELECT gwcode, year, population AS w FROM demography WHERE population IS NOT NULL
), downloads AS (
    SELECT gwcode, year, arg_min(population, iso2c) AS i
    FROM development_indicators WHERE population IS NOT NULL GROUP BY 1, 2
)
SELECT gwcode, year, w AS workbook_population, i AS indicator_population, i / nullif(w, 0) AS population_ratio,
    CASE WHEN i IS NULL THEN 'only_workbook' WHEN w IS NULL THEN 'only_indicator'
        WHEN abs(w - i) <= 0.05::DOUBLE * abs(w) THEN 'agree' ELSE 'differ' END AS status
FROM workbooks FULL JOIN downloads USING (gwcode, year)
WHERE gwcode <> 347 AND year BETWEEN 1980 AND 2024
