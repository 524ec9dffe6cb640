WITH rises AS (
    SELECT gwcode, min(later.year) AS first_rise
    FROM analysis_panel later JOIN analysis_panel earlier USING (gwcode)
    WHERE later.year = earlier.year + 1 AND later.barriers_total > earlier.barriers_total GROUP BY 1
), observed AS (
    SELECT gwcode, year, total_oda_log AS y, coalesce(first_rise, 9999) AS first_rise
    FROM analysis_panel LEFT JOIN rises USING (gwcode) WHERE isfinite(barriers_total) AND isfinite(total_oda_log)
), changes AS (
    SELECT first_rise, base.year + 1 AS cohort, other.year, other.y - base.y AS change
    FROM observed base JOIN observed other USING (gwcode, first_rise) WHERE abs(other.year - base.year - 1) <= 5
), controls AS (
    SELECT cohort, year, avg(change) AS expected FROM changes WHERE first_rise > greatest(cohort, year) GROUP BY 1, 2
)
SELECT year - cohort AS year_offset, count(DISTINCT cohort) AS n_cohorts, count(*) AS n_states,
    avg(change - expected) AS effect
FROM changes JOIN controls USING (cohort, year) WHERE first_rise = cohort GROUP BY 1
