SELECT gwcode, cowcode, country, iso2, iso3, un, region, un_region, un_subregion, count(*) AS years_included
FROM panel_spine GROUP BY ALL
