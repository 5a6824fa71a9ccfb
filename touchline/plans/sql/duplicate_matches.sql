SELECT match_date, home_team, away_team, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       count(DISTINCT {'home': fthg, 'away': ftag, 'result': ftr}) > 1 AS is_conflicting
FROM (${clean_matches})
GROUP BY match_date, home_team, away_team
HAVING count(*) > 1
