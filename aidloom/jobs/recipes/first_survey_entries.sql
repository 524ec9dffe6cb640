SELECT gwcode, year, COLUMNS('^q') FROM survey_keys
WHERE gwcode IS NOT NULL AND year IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY gwcode, year)
