SELECT row_no, ccode, country, year, known(COLUMNS('^q')) AS "\0" FROM law_survey
