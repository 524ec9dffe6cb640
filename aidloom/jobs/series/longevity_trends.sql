WITH points AS (
    SELECT iso2c, year - 2024 AS u, CASE WHEN year >= 2008 AND year NOT IN (2020, 2021) THEN obs_value END AS y
    FROM current_indicators WHERE indicator_code = 'SP.DYN.LE00.IN'
)
SELECT iso2c, count(y) AS n_points,
    CASE WHEN count(y) >= 2 THEN regr_slope(y, u) END AS slope,
    CASE WHEN count(y) >= 2 THEN regr_intercept(y, u) END AS predicted_2024
FROM points GROUP BY 1
