SELECT file_name, round_no, count(*)::INT AS n_matches,
       list_unique(list(home_team) || list(away_team))::INT AS n_teams,
       min(match_date) AS first_date, max(match_date) AS last_date,
       n_matches = 9 AND n_teams = 18 AS is_sound
FROM (
    SELECT *, ((8 + row_number() OVER (
        PARTITION BY file_name ORDER BY match_date, home_team, away_team, row_id)) // 9)::INT
        AS round_no
    FROM (${listed_rows})
)
GROUP BY file_name, round_no
