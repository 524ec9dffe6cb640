SELECT activity_id, reported_at, year, de_donorcode, de_recipientcode, usd_commitment_defl
FROM aid_reports WHERE category = 10 AND bi_multi = 1 AND year >= 1990 AND year < 2024
