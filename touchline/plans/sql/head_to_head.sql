WITH matches AS (${clean_matches}), meetings AS (
    FROM (${sides_of_matches}) WHERE points IS NOT NULL AND team <> opponent
)
SELECT m.row_id, count(points) AS n_meetings, count(*) FILTER (points = 3) AS home_team_wins,
       count(*) FILTER (points = 1) AS n_draws, count(*) FILTER (points = 0) AS away_team_wins,
       max(meetings.match_date) AS last_meeting
FROM matches AS m
LEFT JOIN meetings
    ON team = m.home_team AND opponent = m.away_team AND meetings.match_date < m.match_date
GROUP BY m.row_id
