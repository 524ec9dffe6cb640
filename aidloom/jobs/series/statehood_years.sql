WITH days AS (
    SELECT gwcode, unnest(generate_series(
        greatest(start_date, DATE '1980-01-01'), least(end_date, DATE '2024-12-31'), INTERVAL 1 DAY
    )) AS moment
    FROM states
)
SELECT gwcode, year(moment)::INT AS year, count(DISTINCT moment)::INT AS days_present,
    days_present = dayofyear(make_date(year, 12, 31)) AS full_year
FROM days GROUP BY 1, 2
