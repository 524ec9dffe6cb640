SELECT iso2c, year, gdp / population AS gdpcap,
    CASE WHEN gdpcap > 0 THEN ln(gdpcap) WHEN gdpcap = 0 THEN '-inf'::DOUBLE WHEN gdpcap < 0 THEN 'NaN'::DOUBLE END AS gdpcap_log
FROM indicator_extract
