SELECT *, avg_row <= 4.5 AS autocracy
FROM spine_lookup
LEFT JOIN (SELECT gwcode, avg(v2x_regime_amb) AS avg_row FROM governance_indicators GROUP BY 1) USING (gwcode)
