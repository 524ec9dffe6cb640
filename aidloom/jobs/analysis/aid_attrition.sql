SELECT year,
    CASE
        WHEN (category = 10 AND bi_multi = 1) IS NOT TRUE THEN 'not_bilateral_aid'
        WHEN initial_report IN (5, 9) THEN 'not_settled'
        WHEN left(aid_t, 1) IN ('E', 'G', 'H') OR purpose_code IN (91010, 99820) OR purpose_code BETWEEN 93010 AND 93018
            THEN 'spent_in_donor_country'
        WHEN is_flow IS NOT TRUE THEN 'no_single_recipient'
        WHEN gwcode IS NULL THEN 'state_unresolved'
        WHEN (year BETWEEN 1990 AND 2023) IS NOT TRUE THEN 'year_not_studied'
        WHEN year_c IS NULL THEN 'state_not_studied'
        ELSE 'in_panel'
    END AS outcome,
    count(*) AS n_rows, coalesce(sum(commitment), 0) AS commitment
FROM classified_reports
LEFT JOIN recipient_states USING (de_recipientcode)
LEFT JOIN analysis_panel USING (gwcode, year)
GROUP BY 1, 2
