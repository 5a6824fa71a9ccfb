SELECT row_id, match_date::VARCHAR AS match_date, home_team, away_team, avgh, avgd, avga
FROM (${listed_rows})
WHERE match_date BETWEEN DATE '2025-12-20' AND DATE '2026-01-04'
