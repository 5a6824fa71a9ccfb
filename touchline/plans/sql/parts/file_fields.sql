-- The unquoted fields of every non-empty line of the season files. Line 1 is the header.
WITH texts AS (
    SELECT file_name,
           list_filter(
               regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n|\r\z'),
               lambda line: line <> '') AS lines
    FROM season_files
    WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%'
), numbered AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts
)
SELECT file_name, line_no,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
FROM numbered
