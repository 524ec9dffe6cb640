SELECT activity_id, reported_at, sector_code, sector_grouping
FROM aid_activities ASOF LEFT JOIN sector_bands ON sector_code >= lower_bound
