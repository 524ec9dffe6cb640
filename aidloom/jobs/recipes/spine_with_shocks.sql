SELECT * FROM (SELECT gwcode, year FROM panel_spine)
LEFT JOIN conflict_flags USING (gwcode, year)
LEFT JOIN disaster_totals USING (gwcode, year)
