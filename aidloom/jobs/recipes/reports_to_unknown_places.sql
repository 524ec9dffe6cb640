SELECT activity_id, reported_at, de_recipientcode, recipient_name FROM aid_activities
WHERE NOT EXISTS (SELECT 1 FROM crosswalk WHERE iso3c = de_recipientcode)
