SELECT DISTINCT gwcode, year, true AS internal_conflict
FROM parties_to_conflicts JOIN conflicts USING (conflict_id, year)
WHERE side = 'a' AND type_of_conflict = 3 AND gwcode IS NOT NULL
