SELECT sector_grouping, lower_bound, count(activity_id) AS n_rows
FROM sector_bands LEFT JOIN reports_with_bands USING (sector_grouping) GROUP BY 1, 2
