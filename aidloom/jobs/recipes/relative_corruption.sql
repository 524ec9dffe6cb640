SELECT *, v2x_corr - avg(v2x_corr) OVER () AS above_mean
FROM (SELECT country_id, year, known(v2x_corr) AS v2x_corr FROM governance)
