SELECT p.gwcode, p.year, p.barriers_total, p.total_oda,
    back1.barriers_total AS barriers_lag1, back2.barriers_total AS barriers_lag2, back1.total_oda AS total_oda_lag1,
    ahead.total_oda AS total_oda_lead1, ahead.prop_contentious AS prop_contentious_lead1,
    p.barriers_total - back1.barriers_total AS barriers_change
FROM analysis_panel p
LEFT JOIN assemble_panel back1 ON back1.gwcode = p.gwcode AND back1.year = p.year - 1
LEFT JOIN assemble_panel back2 ON back2.gwcode = p.gwcode AND back2.year = p.year - 2
LEFT JOIN assemble_panel ahead ON ahead.gwcode = p.gwcode AND ahead.year = p.year + 1
