WITH levels AS (
    SELECT gwcode, year, barrier, height FROM analysis_panel UNPIVOT (height FOR barrier IN (advocacy, entry, funding))
), events AS (
    SELECT gwcode, barrier, later.year
    FROM levels later JOIN levels earlier USING (gwcode, barrier)
    WHERE later.year = earlier.year + 1 AND later.height > earlier.height
), frame AS (
    SELECT *, unnest(range(-5, 6))::INT AS year_offset FROM (SELECT unnest(['advocacy', 'entry', 'funding']) AS barrier)
)
SELECT barrier, year_offset, count(p.year) AS n_events,
    avg(total_oda) FILTER (isfinite(total_oda)) AS mean_oda,
    avg(prop_contentious) FILTER (isfinite(prop_contentious)) AS mean_prop_contentious
FROM frame
LEFT JOIN events USING (barrier)
LEFT JOIN analysis_panel p ON p.gwcode = events.gwcode AND p.year = events.year + year_offset
GROUP BY 1, 2
