SELECT dis_no, COLUMNS('^total_'),
    CASE WHEN COLUMNS('^total_') > -1 THEN ln(1 + COLUMNS('^total_')) WHEN COLUMNS('^total_') = -1 THEN '-inf'::DOUBLE
        WHEN COLUMNS('^total_') < -1 THEN 'NaN'::DOUBLE END AS "\0_log"
FROM disasters_by_year
