SELECT dis_no, iso, country, COLUMNS('^disaster_'), known(COLUMNS('^(total|no)_')) AS "\0", entered_at,
    try_cast(trunc(try_cast(regexp_extract(left(dis_no, 4), $NUMBER, 1) AS DOUBLE)) AS INT) AS year
FROM disasters
