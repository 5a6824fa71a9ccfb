-- The data lines of the season files, typed, with what their file's header offers.
WITH split AS (${file_fields}), cells AS (
    SELECT file_name, body.line_no, head.fields AS names,
           list_transform(body.fields, lambda field:
               if(field IN ('', 'NA', 'N/A', '#N/A', 'NaN', 'NULL'), NULL, field)) AS cell
    FROM split AS body JOIN split AS head USING (file_name)
    WHERE head.line_no = 1 AND body.line_no > 1
), named AS (
    SELECT file_name, line_no,
           list_has_all(names, ['Date', 'HomeTeam', 'AwayTeam', 'FTHG', 'FTAG', 'FTR'])
               AS is_usable,
           list_contains(names, 'FTR') AS has_results,
           cell[list_position(names, 'Date')] AS match_date,
           cell[list_position(names, 'HomeTeam')] AS home_team,
           cell[list_position(names, 'AwayTeam')] AS away_team,
           TRY_CAST(cell[list_position(names, 'FTHG')] AS DOUBLE) AS fthg,
           TRY_CAST(cell[list_position(names, 'FTAG')] AS DOUBLE) AS ftag,
           cell[list_position(names, 'FTR')] AS ftr,
           TRY_CAST(cell[list_position(names, 'AvgH')] AS DOUBLE) AS avgh,
           TRY_CAST(cell[list_position(names, 'AvgD')] AS DOUBLE) AS avgd,
           TRY_CAST(cell[list_position(names, 'AvgA')] AS DOUBLE) AS avga
    FROM cells
)
SELECT * REPLACE (
    if(fthg = floor(fthg), TRY_CAST(fthg AS INT), NULL) AS fthg,
    if(ftag = floor(ftag), TRY_CAST(ftag AS INT), NULL) AS ftag,
    ${finite_odds})
FROM named
