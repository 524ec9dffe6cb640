WITH events AS (
    SELECT gwcode, year, coalesce(COLUMNS('oda|^prop_|^natural_'), 0) AS "\0"
    FROM panel_spine LEFT JOIN aid_totals USING (gwcode, year) LEFT JOIN disaster_totals USING (gwcode, year)
), joined AS (
    SELECT *, un_gdp / population AS gdpcap, total_oda / population AS oda_per_capita
    FROM panel_spine
    JOIN events USING (gwcode, year)
    JOIN shock_history USING (gwcode, year, natural_dis_count)
    LEFT JOIN real_gdp USING (gwcode, year)
    LEFT JOIN demography USING (gwcode, year)
    LEFT JOIN composite_index USING (gwcode, year)
    LEFT JOIN governance_indicators USING (gwcode, year)
), to_log AS (
    SELECT * REPLACE (CASE WHEN gwcode = 345 THEN 'Serbia' ELSE country END AS country),
        gdpcap AS gdpcap_log, population AS population_log, 1 + COLUMNS('oda') AS "\0_log"
    FROM joined
)
SELECT * NOT LIKE '%log',
    CASE WHEN COLUMNS('_log') > 0 THEN ln(COLUMNS('_log')) WHEN COLUMNS('_log') = 0 THEN '-inf'::DOUBLE
        WHEN COLUMNS('_log') < 0 THEN 'NaN'::DOUBLE END AS "\0",
    year >= 1990 AS post_1989,
    year >= 1990 AND NOT (gwcode = 316 AND year <= 1992) AND NOT (gwcode = 365 AND year <= 1991) AS laws
FROM to_log
WHERE NOT (gwcode = 345 AND year < 2006)
