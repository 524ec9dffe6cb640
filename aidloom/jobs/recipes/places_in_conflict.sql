SELECT location_name, year, count(*) > 0 AS any_conflict FROM conflicts GROUP BY 1, 2
