SELECT (3 - grouping(year) - grouping(sector_grouping) - grouping(donor_iso3))::INT AS depth,
    year, sector_grouping, donor_iso3, count(*) AS n_rows, count(DISTINCT recipient_iso3) AS n_recipients,
    coalesce(sum(commitment), 0) AS commitment
FROM flows GROUP BY ROLLUP (year, sector_grouping, donor_iso3)
