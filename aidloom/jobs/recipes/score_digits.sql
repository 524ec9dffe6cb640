SELECT file_id, row_no, score_text, nullif(regexp_extract(score_text, '^([0-9]+)/', 1), '') AS digits FROM rating_rows
