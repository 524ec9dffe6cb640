-- The well-formed data lines of the current CSV files, each with its file's header.
SELECT file_path, r.line_no, h.fields AS header, r.fields
FROM csv_fields r JOIN csv_fields h USING (file_path)
WHERE h.line_no = 1 AND r.line_no > 1 AND len(r.fields) = len(h.fields)
