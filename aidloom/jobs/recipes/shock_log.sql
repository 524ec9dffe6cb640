SELECT 'conflict' AS kind, conflict_id::VARCHAR AS event_id, year, location_name AS place FROM conflicts
UNION ALL SELECT 'disaster', dis_no, year, country FROM disasters_by_year
