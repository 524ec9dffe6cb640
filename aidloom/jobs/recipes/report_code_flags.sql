SELECT activity_id, reported_at, right(de_recipientcode, 2) = '_X' AS to_group,
    (left(aid_t, 1) IN ('E', 'G', 'H') OR purpose_code IN (91010, 99820) OR purpose_code BETWEEN 93010 AND 93018)
        IS TRUE AS in_donor
FROM aid_activities
