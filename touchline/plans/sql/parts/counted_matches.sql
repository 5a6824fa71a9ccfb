-- The matches that count towards a league table.
FROM (${labelled_matches})
WHERE league IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY match_date, home_team, away_team)
