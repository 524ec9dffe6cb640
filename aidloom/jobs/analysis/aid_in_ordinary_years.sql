WITH judged AS (
    SELECT donor_iso3, recipient_gwcode, commitment,
        EXISTS (FROM conflict_flags c WHERE c.gwcode = f.recipient_gwcode AND f.year - c.year::BIGINT BETWEEN 0 AND 4)
        OR EXISTS (
            FROM disaster_totals d WHERE d.gwcode = f.recipient_gwcode AND f.year - d.year::BIGINT BETWEEN 0 AND 1
                AND known(natural_dis_deaths) >= 1000
        )
        OR (
            SELECT bool_and(f.year < year(start_date)) OR bool_and((f.year > year(end_date)) IS TRUE)
            FROM states s WHERE s.gwcode = f.recipient_gwcode
        ) IS TRUE AS is_excluded
    FROM flows_tidy f
)
SELECT donor_iso3, recipient_gwcode,
    count(*) FILTER (NOT is_excluded) AS n_kept, count(*) FILTER (is_excluded) AS n_excluded,
    coalesce(sum(commitment) FILTER (NOT is_excluded), 0) AS kept_commitment,
    coalesce(sum(commitment) FILTER (is_excluded), 0) AS excluded_commitment
FROM judged
GROUP BY ALL
