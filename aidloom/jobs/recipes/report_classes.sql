SELECT activity_id, reported_at, contentious, cso_flow, cso_channels FROM classified_reports
