SELECT iso, disaster_group, coalesce(sum(COLUMNS('^(total|no)_')), 0) AS "\0", count(*) AS n_rows
FROM disasters_by_year GROUP BY 1, 2
