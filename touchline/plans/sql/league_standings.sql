WITH matches AS (${counted_matches})
SELECT *, (rank() OVER (
    PARTITION BY league, season ORDER BY points DESC, gf - ga DESC, gf DESC))::INT AS place
FROM (
    SELECT league, season, team, count(*) AS played, count(*) FILTER (points = 3) AS won,
           count(*) FILTER (points = 1) AS drawn, count(*) FILTER (points = 0) AS lost,
           sum(coalesce(gf, 0))::BIGINT AS gf, sum(coalesce(ga, 0))::BIGINT AS ga,
           sum(points)::BIGINT AS points
    FROM (${sides_of_matches}) GROUP BY league, season, team
)
