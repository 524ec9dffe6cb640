SELECT dis_no, COLUMNS('^total_'), COLUMNS('^total_') / max(COLUMNS('^total_')) OVER () AS "\0_std" FROM disasters_by_year
