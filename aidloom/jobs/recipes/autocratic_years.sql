SELECT country_id, year, known(v2x_regime_amb) AS v2x_regime_amb, known(v2x_regime_amb) <= 4.5 AS autocracy
FROM governance
