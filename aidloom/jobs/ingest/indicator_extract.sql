SELECT iso2c, year, max(country) AS country, max(region) AS region, max(income) AS income,
    max(obs_value) FILTER (indicator_code = 'NY.GDP.PCAP.PP.KD') AS gdp_percap,
    max(obs_value) FILTER (indicator_code = 'NY.GDP.MKTP.PP.KD') AS gdp,
    max(obs_value) FILTER (indicator_code = 'NE.TRD.GNFS.ZS') AS trade_pct_gdp,
    max(obs_value) FILTER (indicator_code = 'SP.POP.TOTL') AS population,
    max(obs_value) FILTER (indicator_code = 'SP.DYN.IMRT.IN') AS infant_mortality,
    max(obs_value) FILTER (indicator_code = 'SP.DYN.LE00.IN') AS life_expectancy
FROM current_indicators
WHERE year BETWEEN 1980 AND 2025 AND indicator_code IN (
    'NY.GDP.PCAP.PP.KD', 'NY.GDP.MKTP.PP.KD', 'NE.TRD.GNFS.ZS', 'SP.POP.TOTL', 'SP.DYN.IMRT.IN', 'SP.DYN.LE00.IN'
)
GROUP BY 1, 2
