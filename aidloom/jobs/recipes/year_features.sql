SELECT gwcode, year, year_c,
    year >= 1990 AND NOT (gwcode = 345 AND year <= 2005 OR gwcode = 316 AND year <= 1992 OR gwcode = 365 AND year <= 1991)
        AS laws,
    year > 1989 AS post_1989
FROM panel_spine
