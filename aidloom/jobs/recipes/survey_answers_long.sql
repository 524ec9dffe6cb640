SELECT row_no, question, answer FROM survey_without_notes UNPIVOT INCLUDE NULLS (answer FOR question IN (COLUMNS('^q')))
