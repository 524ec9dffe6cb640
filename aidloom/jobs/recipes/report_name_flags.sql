SELECT activity_id, reported_at, recipient_name, regexp_matches(lower(recipient_name), 'unspecified|regional') AS to_group
FROM aid_activities
