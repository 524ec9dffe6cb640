WITH filled AS (
    SELECT gwcode, year, internal_conflict IS TRUE AS internal_conflict, coalesce(natural_dis_count, 0) AS natural_dis_count
    FROM panel_spine LEFT JOIN conflict_flags USING (gwcode, year) LEFT JOIN disaster_totals USING (gwcode, year)
)
SELECT *, bool_or(internal_conflict) OVER recent AS internal_conflict_past_5,
    sum(natural_dis_count) OVER recent >= 5 AS natural_dis_past_5
FROM filled
WINDOW recent AS (PARTITION BY gwcode ORDER BY year ROWS 4 PRECEDING)
