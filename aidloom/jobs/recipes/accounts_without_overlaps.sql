SELECT * FROM national_accounts
WHERE NOT EXISTS (
    SELECT 1 FROM corrections
    WHERE rule_name = 'gdp_drop' AND match_value = area
        AND (from_year IS NULL OR year >= from_year) AND (to_year IS NULL OR year <= to_year)
)
