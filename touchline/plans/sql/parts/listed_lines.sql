-- The lines of the season files that name a match, numbered in file order.
WITH raw AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS row_id FROM (${file_lines})
)
FROM (${listed_of_raw})
