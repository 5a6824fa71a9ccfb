WITH matches AS (${counted_matches}), totals AS (
    SELECT days.*, team, count(*) AS played, sum(points)::BIGINT AS points,
           sum(coalesce(gf, 0)) AS gf, sum(coalesce(ga, 0)) AS ga
    FROM (SELECT DISTINCT league, season, match_date FROM matches) AS days
    JOIN (${sides_of_matches}) AS sides
        ON (sides.league, sides.season) = (days.league, days.season)
        AND sides.match_date < days.match_date
    GROUP BY ALL
), tables_by_day AS (
    SELECT *, (rank() OVER (
        PARTITION BY league, season, match_date
        ORDER BY points DESC, gf - ga DESC, gf DESC))::INT AS place
    FROM totals
)
SELECT row_id,
       coalesce(h.played, 0) AS home_played, coalesce(h.points, 0) AS home_points,
       h.place AS home_place,
       coalesce(a.played, 0) AS away_played, coalesce(a.points, 0) AS away_points,
       a.place AS away_place
FROM matches AS m
LEFT JOIN tables_by_day AS h
    ON (h.league, h.season, h.match_date, h.team) = (m.league, m.season, m.match_date, m.home_team)
LEFT JOIN tables_by_day AS a
    ON (a.league, a.season, a.match_date, a.team) = (m.league, m.season, m.match_date, m.away_team)
