-- Every aid report with its classes, and whether it counts as a bilateral flow.
SELECT *, de_donorcode AS donor_iso3, de_recipientcode AS recipient_iso3,
    known(usd_commitment_defl) * 1000000 AS commitment,
    CASE WHEN sector_code IN (151, 152) THEN 'high' ELSE 'low' END AS contentious,
    CASE
        WHEN sector_code < 100 THEN NULL WHEN sector_code < 200 THEN 'social'
        WHEN sector_code < 300 THEN 'economic' WHEN sector_code < 400 THEN 'production'
        WHEN sector_code < 500 THEN 'multisector' WHEN sector_code < 600 THEN 'commodity'
        WHEN sector_code < 700 THEN 'debt' WHEN sector_code < 910 THEN 'humanitarian'
        WHEN sector_code < 930 THEN 'administrative' WHEN sector_code < 998 THEN 'refugees'
        WHEN sector_code >= 998 THEN 'unspecified'
    END AS sector_grouping,
    (aid_t = 'B01' OR channel_code BETWEEN 20000 AND 29999) IS TRUE AS cso_flow,
    CASE
        WHEN channel_code = 20000 OR aid_t = 'B01' THEN 'cso_unspecified'
        WHEN channel_code // 1000 = 21 THEN 'cso_international'
        WHEN channel_code // 1000 = 22 THEN 'cso_donor'
        WHEN channel_code // 1000 = 23 THEN 'cso_developing'
    END AS cso_channels,
    category = 10 AND bi_multi = 1 AND NOT ends_with(de_recipientcode, '_X')
        AND NOT regexp_matches(lower(recipient_name), 'unspecified|regional')
        AND NOT regexp_matches(coalesce(aid_t, ''), '^[EGH]')
        AND (purpose_code IN (91010, 99820) OR purpose_code BETWEEN 93010 AND 93018) IS NOT TRUE AS passes_other_rules,
    passes_other_rules AND coalesce(initial_report, 0) NOT IN (5, 9) AS is_flow
FROM aid_activities
