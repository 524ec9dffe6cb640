SELECT feature_id, iso_a3,
    CASE WHEN c.correction_id IS NOT NULL THEN c.new_value WHEN n.correction_id IS NOT NULL THEN n.new_value
        ELSE iso_a3_eh END AS iso3,
    name, geometry_wkb
FROM features
LEFT JOIN corrections c ON c.rule_name = 'map_code' AND c.match_value = iso_a3_eh
LEFT JOIN corrections n ON n.rule_name = 'map_name' AND n.match_value = name
WHERE iso_a3 IS NOT NULL AND iso_a3 NOT IN (SELECT match_value FROM corrections WHERE rule_name = 'map_drop')
