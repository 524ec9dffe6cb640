-- The classified reports that count as bilateral flows.
SELECT * EXCLUDE (project_title, long_description) FROM classified_reports WHERE is_flow
