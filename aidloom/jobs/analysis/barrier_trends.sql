SELECT region, year, question_clean, count(*) AS n_states, count(*) FILTER (score > 0) AS n_restricting,
    n_restricting / n_states AS share_restricting, avg(score) AS mean_score
FROM law_items_long JOIN panel_spine USING (gwcode, year)
WHERE score IS NOT NULL GROUP BY 1, 2, 3
