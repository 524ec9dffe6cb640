WITH marks AS (
    SELECT *, lag(score) OVER series AS old_score
    FROM law_items_long
    WINDOW series AS (PARTITION BY gwcode, question ORDER BY year)
    QUALIFY row_number() OVER series = 1 OR score <> old_score
)
SELECT gwcode, question, year, barrier, old_score, score AS new_score,
    CASE WHEN score > old_score THEN 'tightened' ELSE 'loosened' END AS direction,
    year - lag(year) OVER (PARTITION BY gwcode, question ORDER BY year) AS years_standing
FROM marks QUALIFY years_standing IS NOT NULL
