SELECT dis_no, iso, r.answer AS region, s.answer AS un_subregion
FROM disasters
LEFT JOIN code_lookups r ON r.rule_name = 'iso3c_to_region' AND r.code = iso
LEFT JOIN code_lookups s ON s.rule_name = 'iso3c_to_un_subregion' AND s.code = iso
