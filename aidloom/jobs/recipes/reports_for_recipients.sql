SELECT activity_id, reported_at, purpose_code FROM aid_activities
WHERE (purpose_code IN (91010, 99820) OR purpose_code BETWEEN 93010 AND 93018) IS NOT TRUE
