-- The latest download of each path.
SELECT * FROM stored_files
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY fetched_at DESC, file_id DESC) = 1
