SELECT file_id, row_no, rating_text, rating, rating_rank
FROM rating_rows
LEFT JOIN (VALUES ('Closed', 1), ('Repressed', 2), ('Obstructed', 3), ('Narrowed', 4), ('Open', 5)) levels(rating, rating_rank)
    ON rating = rating_text
