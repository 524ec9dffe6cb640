SELECT gwcode, start_date, CASE gwcode WHEN 315 THEN 316 WHEN 340 THEN 345 ELSE gwcode END AS panel_gwcode FROM states
