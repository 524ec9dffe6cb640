WITH aid AS (
    SELECT *, recipient_gwcode AS gwcode FROM flows_tidy WHERE donor_iso3 IS NOT NULL AND year BETWEEN 1990 AND 2023
)
SELECT donor_iso3, gwcode, year, count(contentious) AS n_rows,
    coalesce(sum(aid.commitment), 0) AS commitment,
    coalesce(sum(aid.commitment) FILTER (contentious = 'high'), 0) AS contentious_commitment,
    coalesce(sum(aid.commitment) FILTER (cso_flow), 0) AS cso_commitment,
    barriers_total
FROM (SELECT DISTINCT donor_iso3, gwcode FROM aid)
JOIN analysis_panel USING (gwcode)
LEFT JOIN aid USING (donor_iso3, gwcode, year)
GROUP BY ALL
