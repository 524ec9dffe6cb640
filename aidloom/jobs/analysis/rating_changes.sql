WITH yearly AS (
    SELECT *, year(fetched_at)::INT AS year FROM all_ratings WHERE iso3 IS NOT NULL AND rating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iso3, year ORDER BY fetched_at DESC, file_id DESC, row_no) = 1
)
SELECT iso3, year, lag(year) OVER series AS previous_year, lag(rating) OVER series AS old_rating, rating AS new_rating,
    rating_rank - lag(rating_rank) OVER series AS rank_change
FROM yearly
WINDOW series AS (PARTITION BY iso3 ORDER BY year)
QUALIFY old_rating <> new_rating
