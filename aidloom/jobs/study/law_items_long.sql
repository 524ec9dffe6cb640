WITH entries AS (
    SELECT * FROM first_survey_entries
    UNION ALL BY NAME
    SELECT gwcode, 2024 AS year FROM first_survey_entries e GROUP BY gwcode HAVING NOT bool_or(e.year = 2024)
), recoded AS (
    SELECT gwcode, year, question, CASE
            WHEN question = 'q2c' THEN 1 - answer
            WHEN question IN ('q3e', 'q3f', 'q4a') THEN answer / 2
            WHEN question IN ('q2d', 'q4c') AND answer = -1 THEN 0
            ELSE answer
        END AS given
    FROM entries UNPIVOT INCLUDE NULLS (answer FOR question IN (COLUMNS('^q')))
)
SELECT gwcode, year, question,
    CASE question
        WHEN 'q2a' THEN 'ngo_register'
        WHEN 'q2b' THEN 'ngo_register_burden'
        WHEN 'q2c' THEN 'ngo_register_appeal'
        WHEN 'q2d' THEN 'ngo_barrier_foreign_funds'
        WHEN 'q3a' THEN 'ngo_disclose_funds'
        WHEN 'q3b' THEN 'ngo_foreign_fund_approval'
        WHEN 'q3c' THEN 'ngo_foreign_fund_channel'
        WHEN 'q3d' THEN 'ngo_foreign_fund_restrict'
        WHEN 'q3e' THEN 'ngo_foreign_fund_prohibit'
        WHEN 'q3f' THEN 'ngo_type_foreign_fund_prohibit'
        WHEN 'q4a' THEN 'ngo_politics'
        WHEN 'q4c' THEN 'ngo_politics_foreign_fund'
    END AS question_clean,
    CASE question[2] WHEN '2' THEN 'entry' WHEN '3' THEN 'funding' ELSE 'advocacy' END AS barrier,
    question IN ('q2a', 'q3a') AS ignore_in_index,
    CASE WHEN count(given) OVER (PARTITION BY gwcode) > 0
        THEN coalesce(last_value(given IGNORE NULLS) OVER (PARTITION BY gwcode, question ORDER BY year), 0)
    END AS score
FROM recoded
