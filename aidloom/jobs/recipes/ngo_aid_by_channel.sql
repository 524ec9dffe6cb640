SELECT recipient_iso3, year,
    coalesce(sum(commitment) FILTER (cso_channels = 'cso_unspecified'), 0) AS oda_cso_unspecified,
    coalesce(sum(commitment) FILTER (cso_channels = 'cso_international'), 0) AS oda_cso_international,
    coalesce(sum(commitment) FILTER (cso_channels = 'cso_donor'), 0) AS oda_cso_donor,
    coalesce(sum(commitment) FILTER (cso_channels = 'cso_developing'), 0) AS oda_cso_developing
FROM flows GROUP BY 1, 2
