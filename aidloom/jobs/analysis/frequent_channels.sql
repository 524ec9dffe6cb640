SELECT lower(trim(channel_name, $BLANKS)) AS channel, count(*) AS n_estimate, sum(count(*)) OVER ()::BIGINT AS n_total
FROM aid_activities WHERE channel <> '' GROUP BY 1
QUALIFY n_estimate * 200 >= n_total
