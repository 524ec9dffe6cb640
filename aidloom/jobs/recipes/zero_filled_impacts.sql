SELECT dis_no, coalesce(COLUMNS('^(total|no)_'), 0) AS "\0" FROM disasters_by_year
