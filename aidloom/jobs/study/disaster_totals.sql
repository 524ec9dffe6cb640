SELECT try_cast(answer AS BIGINT) AS gwcode, year,
    coalesce(sum(total_deaths), 0) AS natural_dis_deaths,
    coalesce(sum(no_injured), 0) AS natural_dis_injured,
    coalesce(sum(no_affected), 0) AS natural_dis_affected,
    coalesce(sum(no_homeless), 0) AS natural_dis_homeless,
    coalesce(sum(total_affected), 0) AS natural_dis_total_affected,
    coalesce(sum(total_damage), 0) AS natural_dis_total_damage,
    count(*) AS natural_dis_count
FROM disasters_by_year JOIN code_lookups ON rule_name = 'iso3c_to_gwn' AND code = iso
WHERE disaster_group = 'Natural' AND year > 1980 AND gwcode IS NOT NULL AND iso IN (SELECT iso3 FROM panel_spine)
GROUP BY 1, 2
