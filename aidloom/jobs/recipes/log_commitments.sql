SELECT activity_id, reported_at,
    CASE WHEN commitment > 0 THEN ln(commitment) WHEN commitment = 0 THEN '-inf'::DOUBLE
        WHEN commitment < 0 THEN 'NaN'::DOUBLE END AS commitment_log,
    CASE WHEN commitment > -1 THEN ln(1 + commitment) WHEN commitment = -1 THEN '-inf'::DOUBLE
        WHEN commitment < -1 THEN 'NaN'::DOUBLE END AS commitment_log1p
FROM classified_reports
