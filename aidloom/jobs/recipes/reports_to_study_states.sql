SELECT activity_id, reported_at, de_recipientcode, gwcode FROM aid_activities JOIN spine_lookup ON iso3 = de_recipientcode
