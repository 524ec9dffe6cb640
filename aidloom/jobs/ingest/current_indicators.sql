-- The latest download of each indicator value.
SELECT * REPLACE (known(obs_value) AS obs_value) FROM indicators_long
QUALIFY row_number() OVER (PARTITION BY iso2c, indicator_code, year ORDER BY fetched_at DESC) = 1
