SELECT a.area, a.year, a.current_gdp,
    a.current_gdp / ((a.current_gdp / a.constant_gdp) / (base.current_gdp / base.constant_gdp)) AS real_gdp
FROM accounts_by_area a LEFT JOIN accounts_by_area base ON base.area = a.area AND base.year = 2023
WHERE (a.area, a.year) IN (SELECT (area, year) FROM account_cells WHERE cell LIKE '%gdp')
