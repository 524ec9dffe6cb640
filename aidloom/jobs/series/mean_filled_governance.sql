WITH given AS (
    SELECT country_id, year, known(COLUMNS('^v2')) AS "\0" FROM governance
), filled AS (
    SELECT country_id, year, list_count([*COLUMNS('^v2')]) AS n_given,
        coalesce(COLUMNS('^v2'), avg(COLUMNS('^v2')) OVER (PARTITION BY country_id)) AS "\0"
    FROM given
)
SELECT * EXCLUDE n_given, (list_count([*COLUMNS('^v2')]) - n_given)::INT AS n_imputed FROM filled
