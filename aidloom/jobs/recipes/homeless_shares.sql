SELECT dis_no, CASE WHEN isnan(no_homeless / total_affected) THEN 0 ELSE no_homeless / total_affected END AS homeless_share
FROM disasters_by_year
