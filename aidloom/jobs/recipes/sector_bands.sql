-- The lowest sector code of each band.
SELECT * FROM (VALUES
    (100, 'social'), (200, 'economic'), (300, 'production'), (400, 'multisector'), (500, 'commodity'),
    (600, 'debt'), (700, 'humanitarian'), (910, 'administrative'), (930, 'refugees'), (998, 'unspecified')
) bands(lower_bound, sector_grouping)
