SELECT source, gwcode, year, count(*) AS n_rows
FROM unsettled_keys JOIN panel_spine USING (gwcode, year)
GROUP BY 1, 2, 3 HAVING count(*) > 1
