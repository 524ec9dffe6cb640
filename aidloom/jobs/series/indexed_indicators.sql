SELECT v.iso2c, v.indicator_code, v.year, v.obs_value, base.obs_value AS base_value,
    100 * v.obs_value / base.obs_value AS index_value
FROM current_indicators v
LEFT JOIN current_indicators base ON base.iso2c = v.iso2c AND base.indicator_code = v.indicator_code AND base.year = 2023
