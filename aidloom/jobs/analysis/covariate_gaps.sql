WITH missing AS (
    SELECT gwcode, variable, year, year - row_number() OVER (PARTITION BY gwcode, variable ORDER BY year) AS run
    FROM analysis_panel UNPIVOT INCLUDE NULLS (
        observed FOR variable IN (advocacy, entry, funding, v2x_polyarchy, v2x_corr, gdpcap_log, un_trade_pct_gdp)
    )
    WHERE isfinite(observed) IS NOT TRUE
)
SELECT gwcode, variable, min(year) AS first_year, max(year) AS last_year, count(*)::INT AS n_years
FROM missing GROUP BY gwcode, variable, run
