SELECT row_number() OVER (ORDER BY de_recipientcode NULLS LAST, year NULLS LAST, activity_id, reported_at) AS sort_position,
    de_recipientcode, year, activity_id, reported_at
FROM aid_activities
