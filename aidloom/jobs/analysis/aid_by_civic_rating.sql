SELECT donor_iso3, rating_rank, count(DISTINCT recipient_iso3) AS n_recipients,
    coalesce(sum(f.commitment), 0) AS commitment, coalesce(sum(f.commitment) FILTER (cso_flow), 0) AS cso_commitment
FROM flows f
LEFT JOIN (SELECT iso3, min(rating_rank) AS rating_rank FROM ratings_clean GROUP BY 1) ON iso3 = recipient_iso3
GROUP BY 1, 2
