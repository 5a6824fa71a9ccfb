-- Each side of "matches" with its rest and its form before the match.
SELECT row_id, is_home, match_date, season, team, opponent, gf, ga, points,
       lag(match_date) OVER appearances AS prev_date,
       coalesce(match_date - lag(match_date) OVER appearances, 7)::DOUBLE AS rest_days,
       (sum(points) OVER last_five)::DOUBLE AS points_last5,
       (sum(gf) OVER last_five)::DOUBLE AS gf_last5,
       (sum(ga) OVER last_five)::DOUBLE AS ga_last5
FROM (${sides_of_matches})
WINDOW appearances AS (PARTITION BY team ORDER BY match_date, is_home DESC, opponent, row_id),
       last_five AS (appearances ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
