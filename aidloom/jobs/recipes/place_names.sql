SELECT name, gwn AS gwcode, iso3c AS iso3, NULL AS microstate FROM crosswalk
UNION ALL SELECT country_name, gwcode, NULL, microstate FROM states
