WITH listed AS (
    SELECT list_name, cell FROM code_lists WHERE column_name = 'code' AND cell IS NOT NULL
), tested AS (
    SELECT de_donorcode,
        year IS NULL AS a,
        de_recipientcode IS NULL OR recipient_name IS NULL AS b,
        aid_t IS NOT NULL AND aid_t NOT IN (SELECT cell FROM listed WHERE list_name = 'aid_type') AS c,
        sector_code IS NOT NULL AND sector_code::VARCHAR NOT IN (SELECT cell FROM listed WHERE list_name = 'sector') AS d,
        purpose_code IS NOT NULL AND purpose_code::VARCHAR NOT IN (SELECT cell FROM listed WHERE list_name = 'purpose') AS e,
        channel_code IS NOT NULL AND channel_code::VARCHAR NOT IN (SELECT cell FROM listed WHERE list_name = 'channel') AS f
    FROM aid_activities
)
SELECT de_donorcode, count(*) AS n_rows, count(*) FILTER (a) AS no_year, count(*) FILTER (b) AS no_recipient,
    count(*) FILTER (c) AS bad_aid_type, count(*) FILTER (d) AS bad_sector, count(*) FILTER (e) AS bad_purpose,
    count(*) FILTER (f) AS bad_channel, count(*) FILTER (a OR b OR c OR d OR e OR f) AS n_failed
FROM tested GROUP BY 1
