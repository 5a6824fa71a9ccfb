WITH winners AS (${winning_updates}), loaded AS (
    FROM (${listed_rows})
    QUALIFY row_id = max(row_id) OVER (PARTITION BY match_date, home_team, away_team)
)
SELECT match_date, home_team, away_team, file_name, league,
       fthg, ftag, ftr, avgh, avgd, avga, origin
FROM (
    SELECT *, 'loaded' AS origin
    FROM loaded ANTI JOIN winners USING (match_date, home_team, away_team)
    UNION ALL BY NAME
    SELECT winners.*, if(loaded.row_id IS NULL, 'inserted', 'updated') AS origin
    FROM winners LEFT JOIN loaded USING (match_date, home_team, away_team)
    WHERE NOT withdrawn
)
