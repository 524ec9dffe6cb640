WITH RECURSIVE links AS (
    SELECT gwcode AS reached, first(continued_as ORDER BY start_date DESC) AS successor FROM states GROUP BY 1
), walks AS (
    SELECT reached AS gwcode, reached, []::BIGINT[] AS behind FROM links
    UNION ALL
    SELECT gwcode, successor, list_append(behind, reached)
    FROM walks JOIN links USING (reached) WHERE successor IS NOT NULL AND NOT list_contains(behind, reached)
), ends AS (
    SELECT *, list_contains(behind, reached) AS circular FROM walks
    QUALIFY len(behind) = max(len(behind)) OVER (PARTITION BY gwcode)
)
SELECT gwcode, CASE WHEN NOT circular THEN reached END AS final_gwcode,
    CASE WHEN NOT circular THEN len(behind)::INT END AS n_steps, circular
FROM ends
