SELECT activity_id, reported_at, commitment FROM classified_reports
