SELECT donor_iso3, year, coalesce(sum(commitment), 0) AS total_oda,
    coalesce(sum(commitment) FILTER (cso_flow), 0) / nullif(total_oda, 0) AS share_cso,
    coalesce(sum(commitment) FILTER (cso_channels = 'cso_developing'), 0) / nullif(total_oda, 0) AS share_domestic,
    coalesce(sum(commitment) FILTER (cso_channels IN ('cso_international', 'cso_donor')), 0)
        / nullif(total_oda, 0) AS share_foreign,
    coalesce(sum(commitment) FILTER (cso_channels = 'cso_unspecified'), 0) / nullif(total_oda, 0) AS share_unspecified
FROM flows GROUP BY 1, 2
