WITH headers AS (
    SELECT file_name, fields,
           list_filter(['Date', 'HomeTeam', 'AwayTeam', 'FTHG', 'FTAG', 'FTR'],
                       lambda name: NOT list_contains(fields, name)) AS lacking
    FROM (${file_fields}) WHERE line_no = 1
)
SELECT file_name,
       CASE WHEN file_name NOT LIKE '%.csv' OR file_name LIKE '%/%' THEN 'ignored'
            WHEN fields IS NULL THEN 'empty'
            WHEN len(lacking) > 0 THEN 'missing_columns'
            ELSE 'ok' END AS status,
       nullif(array_to_string(lacking, ','), '') AS missing_columns,
       coalesce(list_has_all(fields, ['AvgH', 'AvgD', 'AvgA']), false) AS has_odds,
       coalesce(list_has_all(fields, ['Date', 'HomeTeam', 'AwayTeam']), false) AS serves_fixtures
FROM season_files LEFT JOIN headers USING (file_name)
