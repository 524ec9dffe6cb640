WITH sums AS (
    SELECT gwcode, year,
        sum(score) FILTER (barrier = 'advocacy' AND NOT ignore_in_index) AS advocacy,
        sum(score) FILTER (barrier = 'entry' AND NOT ignore_in_index) AS entry,
        sum(score) FILTER (barrier = 'funding' AND NOT ignore_in_index) AS funding,
        min(score) FILTER (question = 'q2a') AS ngo_register,
        min(score) FILTER (question = 'q2b') AS ngo_register_burden,
        min(score) FILTER (question = 'q2c') AS ngo_register_appeal,
        min(score) FILTER (question = 'q2d') AS ngo_barrier_foreign_funds,
        min(score) FILTER (question = 'q3a') AS ngo_disclose_funds,
        min(score) FILTER (question = 'q3b') AS ngo_foreign_fund_approval,
        min(score) FILTER (question = 'q3c') AS ngo_foreign_fund_channel,
        min(score) FILTER (question = 'q3d') AS ngo_foreign_fund_restrict,
        min(score) FILTER (question = 'q3e') AS ngo_foreign_fund_prohibit,
        min(score) FILTER (question = 'q3f') AS ngo_type_foreign_fund_prohibit,
        min(score) FILTER (question = 'q4a') AS ngo_politics,
        min(score) FILTER (question = 'q4c') AS ngo_politics_foreign_fund
    FROM law_items_long GROUP BY 1, 2
)
SELECT gwcode, year, advocacy, entry, funding,
    advocacy / max(advocacy) OVER () AS advocacy_std,
    entry / max(entry) OVER () AS entry_std,
    funding / max(funding) OVER () AS funding_std,
    advocacy + entry + funding AS barriers_total,
    advocacy_std + entry_std + funding_std AS barriers_total_std,
    COLUMNS('^ngo_')
FROM sums
UNION ALL BY NAME
SELECT gwcode, year, 0 AS advocacy, 0 AS entry, 0 AS funding, 0 AS advocacy_std, 0 AS entry_std, 0 AS funding_std,
    0 AS barriers_total, 0 AS barriers_total_std
FROM (VALUES (365, 1990), (365, 1991), (437, 1990)) patches(gwcode, year) ANTI JOIN sums USING (gwcode, year)
