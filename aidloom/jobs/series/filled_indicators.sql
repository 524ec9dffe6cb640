WITH grid AS (
    SELECT *, unnest(range(1980, 2025))::INT AS year FROM (SELECT DISTINCT iso2c, indicator_code FROM indicators_long)
)
SELECT iso2c, indicator_code, grid.year, obs_value AS filled_value, known.year AS source_year
FROM grid
ASOF LEFT JOIN (SELECT * FROM current_indicators WHERE obs_value IS NOT NULL) known USING (iso2c, indicator_code, year)
