SELECT file_name, match_date::VARCHAR AS match_date, home_team, away_team, avgh, avgd, avga
FROM (${listed_lines})
WHERE has_results AND ${is_unplayed}
