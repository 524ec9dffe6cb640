SELECT year, autocracy, count(*) AS n_states, count(*) FILTER (p.total_oda > 0 AND NOT isnan(p.total_oda)) AS n_aided, sum(p.total_oda) AS total_oda,
    sum(oda_contentious_high) / nullif(sum(p.total_oda), 0) AS contentious_share, avg(barriers_total) AS mean_barriers
FROM analysis_panel p JOIN regime_classes USING (gwcode) GROUP BY 1, 2
