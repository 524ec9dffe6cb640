SELECT * FROM (
    SELECT iso2c, year, indicator_code, obs_value FROM current_indicators
    WHERE indicator_code IN (
        'NY.GDP.PCAP.PP.KD', 'NY.GDP.MKTP.PP.KD', 'NE.TRD.GNFS.ZS', 'SP.POP.TOTL', 'SP.DYN.IMRT.IN', 'SP.DYN.LE00.IN'
    )
) PIVOT (min(obs_value) FOR indicator_code IN (
    'NY.GDP.PCAP.PP.KD' AS gdp_percap, 'NY.GDP.MKTP.PP.KD' AS gdp, 'NE.TRD.GNFS.ZS' AS trade_pct_gdp,
    'SP.POP.TOTL' AS population, 'SP.DYN.IMRT.IN' AS infant_mortality, 'SP.DYN.LE00.IN' AS life_expectancy
))
