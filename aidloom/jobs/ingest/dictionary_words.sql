-- One row per word that identifies a dictionary entry.
SELECT name, gwn, iso3c, unnest(name_words) AS word FROM crosswalk
