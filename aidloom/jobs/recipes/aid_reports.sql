SELECT * REPLACE (known(usd_commitment_defl) AS usd_commitment_defl) FROM aid_activities
