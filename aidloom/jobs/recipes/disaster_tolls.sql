SELECT dis_no, iso AS iso3, disaster_type AS kind, total_deaths AS deaths, no_injured AS injured FROM disasters_by_year
