WITH yearly AS (
    SELECT donor_iso3, recipient_gwcode, year, coalesce(sum(commitment), 0) AS commitment
    FROM flows_tidy WHERE recipient_gwcode IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3
)
SELECT yearly.*, law.year AS law_year, barriers_total, advocacy, entry, funding
FROM yearly
ASOF LEFT JOIN (SELECT * FROM composite_index WHERE barriers_total IS NOT NULL) law
    ON recipient_gwcode = gwcode AND yearly.year > law.year
