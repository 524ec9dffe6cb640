WITH trail AS (
    SELECT activity_id, reported_at, count(*) AS n_copies, year, de_donorcode, de_recipientcode, initial_report,
        commitment, is_flow IS TRUE AS counted, (initial_report = 5 AND passes_other_rules) IS TRUE AS is_pending
    FROM classified_reports
    WHERE activity_id IN (SELECT activity_id FROM aid_activities WHERE initial_report = 5)
    GROUP BY ALL
)
SELECT * EXCLUDE (is_pending), bool_or(is_pending) OVER activity AND NOT bool_or(counted) OVER activity AS lost
FROM trail
WINDOW activity AS (PARTITION BY activity_id)
