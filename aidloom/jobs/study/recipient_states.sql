WITH microstates AS (
    SELECT country_name AS recipient_name, min(gwcode) AS fallback
    FROM states WHERE microstate GROUP BY 1 HAVING count(DISTINCT gwcode) = 1
), named AS (
    SELECT de_recipientcode, recipient_name, coalesce(gwcode, fallback) AS state
    FROM flows JOIN name_translations USING (recipient_name) LEFT JOIN microstates USING (recipient_name)
)
SELECT de_recipientcode, CASE WHEN count(DISTINCT state) = 1 THEN min(state) END AS gwcode,
    count(DISTINCT recipient_name) AS n_names, count(DISTINCT state) AS n_states, count(*) AS n_rows
FROM named GROUP BY 1
