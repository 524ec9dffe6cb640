WITH added AS (
    SELECT *, year - 2024.0::DOUBLE AS u FROM development_indicators
    WHERE gwcode = 347 AND year >= 2008
    QUALIFY iso2c = min(iso2c) OVER (PARTITION BY year)
), powers AS (
    SELECT count(*) AS s0, sum(u) AS s1, sum(u ^ 2) AS s2, sum(u ^ 3) AS s3, sum(u ^ 4) AS s4,
        sum(infant_mortality) AS t0, sum(infant_mortality * u) AS t1, sum(infant_mortality * u * u) AS t2
    FROM added WHERE infant_mortality IS NOT NULL
), parabola AS (
    -- Cramer's rule on the normal equations.
    SELECT (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2))
        / (s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)) AS predicted
    FROM powers WHERE s0 >= 3
), straight AS (
    SELECT regr_intercept(life_expectancy, u) AS predicted
    FROM added WHERE year NOT IN (2020, 2021) HAVING count(life_expectancy) >= 2
)
SELECT gwcode, year, population,
    CASE WHEN year = 2024 THEN (SELECT predicted FROM parabola) ELSE infant_mortality END AS infant_mortality,
    CASE WHEN year = 2024 THEN (SELECT predicted FROM straight) ELSE life_expectancy END AS life_expectancy
FROM added
UNION ALL
SELECT gwcode, year, population_thousands * 1000, infant_mortality, life_expectancy
FROM keyed_estimates ANTI JOIN added USING (gwcode, year)
QUALIFY row_number() OVER (PARTITION BY gwcode, year ORDER BY file_name, row_no) = 1
