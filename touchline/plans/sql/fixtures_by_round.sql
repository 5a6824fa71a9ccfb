SELECT file_name, match_date::VARCHAR AS match_date, home_team, away_team, avgh, avgd, avga
FROM (${listed_lines})
QUALIFY row_number() OVER (
    PARTITION BY file_name ORDER BY match_date, home_team, away_team, line_no) BETWEEN 136 AND 144
