WITH finite AS (
    SELECT region, variable, CASE WHEN isfinite(observed) THEN observed END AS x
    FROM analysis_panel UNPIVOT INCLUDE NULLS (observed FOR variable IN (
        total_oda, oda_per_capita, prop_contentious, barriers_total, v2x_polyarchy,
        v2x_corr, gdpcap_log, un_trade_pct_gdp, population, natural_dis_count
    ))
)
SELECT region, variable, count(x) AS n_finite, count(*) - count(x) AS n_missing, avg(x) AS mean_value,
    stddev_samp(x) AS sd_value, min(x) AS min_value, median(x) AS median_value, max(x) AS max_value
FROM finite GROUP BY 1, 2
