SELECT * EXCLUDE (ccode, country, year) REPLACE (
    1 - q2c AS q2c, q3e / 2 AS q3e, q3f / 2 AS q3f, q4a / 2 AS q4a,
    CASE WHEN q2d = -1 THEN 0 ELSE q2d END AS q2d, CASE WHEN q4c = -1 THEN 0 ELSE q4c END AS q4c
)
FROM survey_without_notes
