WITH cells AS (
    SELECT area, year, cell, count(*) AS n, CASE WHEN count(*) = 1 THEN min(amount) END AS amount
    FROM account_cells WHERE area IS NOT NULL GROUP BY 1, 2, 3
)
SELECT area, year,
    min(amount) FILTER (cell = 'constant_gdp') AS constant_gdp,
    min(amount) FILTER (cell = 'constant_exports') AS constant_exports,
    min(amount) FILTER (cell = 'constant_imports') AS constant_imports,
    min(amount) FILTER (cell = 'current_gdp') AS current_gdp,
    min(amount) FILTER (cell = 'current_exports') AS current_exports,
    min(amount) FILTER (cell = 'current_imports') AS current_imports,
    count(*) FILTER (n > 1)::INT AS repeated_cells
FROM cells GROUP BY 1, 2
