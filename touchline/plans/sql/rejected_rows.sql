SELECT row_id, file_name,
       CASE WHEN match_date IS NULL THEN 'no_date'
            WHEN ${match_day} IS NULL THEN 'bad_date'
            WHEN home_team IS NULL OR away_team IS NULL THEN 'no_team'
            ELSE 'no_result' END AS reason,
       match_date, home_team, away_team, ftr
FROM season_rows ANTI JOIN (${clean_matches}) USING (row_id)
