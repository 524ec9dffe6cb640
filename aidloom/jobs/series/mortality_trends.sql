-- Cramer's rule on the normal equations.
WITH points AS (
    SELECT iso2c, obs_value AS y, CASE WHEN year >= 2008 AND obs_value IS NOT NULL THEN year - 2024.0::DOUBLE END AS u
    FROM current_indicators WHERE indicator_code = 'SP.DYN.IMRT.IN'
), powers AS (
    SELECT iso2c, count(u) AS s0, sum(u) AS s1, sum(u ^ 2) AS s2, sum(u ^ 3) AS s3, sum(u ^ 4) AS s4,
        sum(y) FILTER (u IS NOT NULL) AS t0, sum(y * u) AS t1, sum(y * u * u) AS t2,
        CASE WHEN s0 >= 3 THEN s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2) END AS det
    FROM points GROUP BY 1
)
SELECT iso2c, s0 AS n_points,
    (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)) / det AS predicted_2024,
    (s0 * (t1 * s4 - s3 * t2) - t0 * (s1 * s4 - s3 * s2) + s2 * (s1 * t2 - t1 * s2)) / det AS slope,
    (s0 * (s2 * t2 - t1 * s3) - s1 * (s1 * t2 - t1 * s2) + t0 * (s1 * s3 - s2 * s2)) / det AS curvature
FROM powers
