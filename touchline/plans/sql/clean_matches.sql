SELECT row_id, file_name, league, match_date, season, home_team, away_team,
       fthg, ftag, ftr, avgh, avgd, avga
FROM (${listed_rows})
WHERE ftr IS NOT NULL
