SELECT iso, disaster_type, count(*) AS n_rows,
    coalesce(sum(total_deaths), 0) AS deaths_known,
    CASE WHEN bool_and(total_deaths IS NOT NULL) THEN sum(total_deaths) END AS deaths_strict,
    coalesce(sum(total_affected), 0) AS affected_known,
    CASE WHEN bool_and(total_affected IS NOT NULL) THEN sum(total_affected) END AS affected_strict,
    coalesce(sum(total_damage), 0) AS damage_known,
    CASE WHEN bool_and(total_damage IS NOT NULL) THEN sum(total_damage) END AS damage_strict
FROM disasters_by_year GROUP BY 1, 2
