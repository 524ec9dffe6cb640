SELECT gwcode, start_date, continued_as,
    (SELECT country_name FROM states heir WHERE heir.gwcode = s.continued_as ORDER BY start_date DESC LIMIT 1) AS successor_name
FROM states s
