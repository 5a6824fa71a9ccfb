SELECT file_name, match_date, home_team, away_team, fthg, ftag, ftr, avgh, avgd, avga
FROM (${file_lines})
WHERE is_usable
