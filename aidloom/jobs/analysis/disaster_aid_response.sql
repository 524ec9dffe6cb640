WITH events AS (
    SELECT DISTINCT dis_no, iso, year FROM disasters_by_year
    WHERE disaster_group = 'Natural' AND iso IS NOT NULL AND year IS NOT NULL
)
SELECT dis_no, iso, e.year,
    coalesce(sum(commitment) FILTER (f.year < e.year), 0) AS aid_before,
    coalesce(sum(commitment) FILTER (f.year >= e.year), 0) AS aid_after,
    count(DISTINCT donor_iso3) FILTER (f.year >= e.year) AS donors_after
FROM events e
LEFT JOIN flows f ON sector_grouping = 'humanitarian' AND recipient_iso3 = iso AND f.year BETWEEN e.year - 2 AND e.year + 1
GROUP BY 1, 2, 3
