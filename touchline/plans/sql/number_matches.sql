SELECT row_id,
       row_number() OVER (ORDER BY match_date, home_team, away_team, row_id) - 1 AS match_id,
       match_date, home_team, away_team
FROM (${clean_matches})
