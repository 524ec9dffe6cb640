WITH edges AS (
    SELECT gwcode, year, year - lag(year) OVER series - 1 AS peace, lead(year) OVER series - year AS until_next
    FROM conflict_flags WINDOW series AS (PARTITION BY gwcode ORDER BY year)
)
SELECT gwcode, opening.year AS start_year, min(closing.year) AS end_year, end_year - start_year + 1 AS n_years,
    opening.peace AS peace_years_before
FROM edges opening JOIN edges closing USING (gwcode)
WHERE coalesce(opening.peace, 1) > 0 AND coalesce(closing.until_next, 2) > 1 AND closing.year >= opening.year
GROUP BY gwcode, opening.year, opening.peace
