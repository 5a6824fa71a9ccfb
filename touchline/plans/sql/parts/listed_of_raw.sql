-- The rows of "raw" that have a valid date and both teams, with their season.
SELECT * EXCLUDE (digits, first_year),
       if(digits = '', first_year || '/' || (first_year + 1),
          '20' || digits[1:2] || '/20' || digits[3:4]) AS season
FROM (
    SELECT *,
           regexp_extract(parse_filename(file_name, true, 'forward_slash'), '\d{4}') AS digits,
           year(match_date) - if(month(match_date) < 7, 1, 0) AS first_year
    FROM (SELECT * REPLACE (${match_day} AS match_date, ${finite_odds}) FROM raw)
)
WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
