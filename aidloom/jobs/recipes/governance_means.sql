SELECT country_id, avg(known(COLUMNS('^v2'))) AS "\0" FROM governance GROUP BY 1
