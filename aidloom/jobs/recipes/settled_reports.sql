SELECT activity_id, reported_at, year, initial_report FROM aid_activities
WHERE year IS NOT NULL AND (initial_report IS NULL OR initial_report NOT IN (5, 9))
