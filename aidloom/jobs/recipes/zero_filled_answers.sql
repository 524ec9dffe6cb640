SELECT gwcode, year, CASE WHEN answered THEN coalesce(COLUMNS('^q'), 0) END AS "\0"
FROM (SELECT *, count(coalesce(*COLUMNS('^q'))) OVER (PARTITION BY gwcode) > 0 AS answered FROM first_survey_entries)
