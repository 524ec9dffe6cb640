SELECT * EXCLUDE fetched_at FROM all_ratings SEMI JOIN current_files USING (file_id)
