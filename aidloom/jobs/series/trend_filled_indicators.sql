WITH predictions AS (
    SELECT iso2c, 'SP.DYN.IMRT.IN' AS indicator_code, 2024 AS year, predicted_2024 FROM mortality_trends
    UNION ALL SELECT iso2c, 'SP.DYN.LE00.IN', 2024, predicted_2024 FROM longevity_trends
)
SELECT iso2c, indicator_code, year, coalesce(obs_value, predicted_2024) AS filled_value,
    obs_value IS NULL AND predicted_2024 IS NOT NULL AS imputed
FROM current_indicators LEFT JOIN predictions USING (iso2c, indicator_code, year)
WHERE year >= 2008 AND indicator_code IN ('SP.DYN.IMRT.IN', 'SP.DYN.LE00.IN')
