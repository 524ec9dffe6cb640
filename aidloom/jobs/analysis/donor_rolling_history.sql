WITH reports AS (
    SELECT DISTINCT activity_id, reported_at, de_donorcode,
        CASE WHEN isfinite(known(usd_commitment_defl)) THEN usd_commitment_defl END AS amount
    FROM aid_activities
)
SELECT activity_id, reported_at, de_donorcode, row_number() OVER frame AS report_no,
    coalesce(sum(amount) OVER frame, 0) * 1000000 AS frame_commitment,
    (bool_or(amount < 0) OVER frame) IS TRUE AS any_negative,
    count(*) OVER frame - count(amount) OVER frame >= 5 AS many_unstated
FROM reports
WINDOW frame AS (PARTITION BY de_donorcode ORDER BY reported_at, activity_id ROWS 99 PRECEDING)
