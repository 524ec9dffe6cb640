WITH finite AS (
    SELECT country_id, year, measure, CASE WHEN isfinite(observed) THEN observed END AS x
    FROM governance UNPIVOT INCLUDE NULLS (observed FOR measure IN (COLUMNS('^v2')))
)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(a.x + b.x) AS n_pairs,
    nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM finite a JOIN finite b USING (country_id, year)
WHERE a.measure < b.measure GROUP BY 1, 2
