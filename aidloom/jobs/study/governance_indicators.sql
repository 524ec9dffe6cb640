WITH settled AS (
    SELECT * EXCLUDE country_id FROM keyed_governance
    QUALIFY country_id = min(country_id) OVER (PARTITION BY gwcode, year)
)
SELECT * REPLACE (
    coalesce(v2x_corr, CASE WHEN gwcode = 692 THEN avg(v2x_corr) OVER (PARTITION BY gwcode) END) AS v2x_corr
)
FROM settled
