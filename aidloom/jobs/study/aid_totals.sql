WITH totals AS (
    SELECT recipient_gwcode AS gwcode, year,
        coalesce(sum(commitment), 0) AS total_oda,
        coalesce(sum(commitment) FILTER (contentious = 'high'), 0) AS oda_contentious_high,
        coalesce(sum(commitment) FILTER (contentious = 'low'), 0) AS oda_contentious_low,
        coalesce(sum(commitment) FILTER (NOT cso_flow), 0) AS oda_cso_total,
        coalesce(sum(commitment) FILTER (cso_channels = 'cso_unspecified'), 0) AS oda_cso_unspecified,
        coalesce(sum(commitment) FILTER (cso_channels = 'cso_international'), 0) AS oda_cso_international,
        coalesce(sum(commitment) FILTER (cso_channels = 'cso_donor'), 0) AS oda_cso_donor,
        coalesce(sum(commitment) FILTER (cso_channels = 'cso_developing'), 0) AS oda_cso_developing
    FROM flows_tidy WHERE recipient_gwcode IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
)
SELECT *,
    coalesce(nullif(oda_contentious_high / total_oda, 'NaN'), 0) AS prop_contentious,
    coalesce(nullif(oda_contentious_low / total_oda, 'NaN'), 0) AS prop_noncontentious,
    coalesce(nullif(oda_cso_total / total_oda, 'NaN'), 0) AS prop_cso,
    coalesce(nullif(oda_cso_international / total_oda, 'NaN'), 0) AS prop_cso_int,
    coalesce(nullif(oda_cso_donor / total_oda, 'NaN'), 0) AS prop_cso_dom,
    coalesce(nullif((oda_cso_international + oda_cso_donor) / total_oda, 'NaN'), 0) AS prop_cso_foreign
FROM totals
