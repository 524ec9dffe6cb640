SELECT dis_no, iso, disaster_type FROM disasters WHERE iso IN (SELECT iso3 FROM panel_spine)
