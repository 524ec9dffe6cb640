-- The dated rows of the three items that the study uses, named by price basis and item.
SELECT *, lower(price_basis) || '_' || CASE item
        WHEN 'Gross Domestic Product (GDP)' THEN 'gdp'
        WHEN 'Exports of goods and services' THEN 'exports'
        WHEN 'Imports of goods and services' THEN 'imports'
    END AS cell
FROM national_accounts
WHERE year IS NOT NULL AND cell IS NOT NULL
