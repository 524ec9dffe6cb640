SELECT de_donorcode, year, coalesce(sum(usd_commitment_defl), 0) AS usd_commitment_defl FROM aid_reports GROUP BY 1, 2
