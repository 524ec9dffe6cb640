SELECT source, count(DISTINCT (gwcode, year)) AS spine_rows, count(*) AS joined_rows
FROM (SELECT unnest(['survey', 'governance', 'population']) AS source, gwcode, year FROM panel_spine)
LEFT JOIN unsettled_keys USING (source, gwcode, year)
GROUP BY 1
