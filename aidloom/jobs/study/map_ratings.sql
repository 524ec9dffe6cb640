SELECT feature_id, name, iso3, geometry_wkb, country, score, rating, rating_rank
FROM map_features LEFT JOIN ratings_clean USING (iso3)
