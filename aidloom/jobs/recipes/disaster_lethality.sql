SELECT dis_no, total_deaths / total_affected AS deaths_per_affected FROM disasters_by_year
