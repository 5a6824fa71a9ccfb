WITH matches AS (${file_matches}) SELECT * EXCLUDE (row_id) FROM (${history_of_matches})
