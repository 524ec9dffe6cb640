WITH RECURSIVE parties AS (
    SELECT DISTINCT conflict_id, gwcode FROM parties_to_conflicts WHERE gwcode IS NOT NULL
), links AS (
    SELECT DISTINCT a.gwcode AS via, b.gwcode AS onward FROM parties a JOIN parties b USING (conflict_id)
), reach AS (
    SELECT gwcode, gwcode AS via FROM parties
    UNION
    SELECT gwcode, onward FROM reach JOIN links USING (via)
)
SELECT r.gwcode, min(via) AS cluster_id, count(DISTINCT via) AS cluster_size, count(DISTINCT conflict_id) AS n_conflicts
FROM reach r JOIN parties p ON p.gwcode = via GROUP BY 1
