SELECT dis_no, year FROM disasters_by_year
