SELECT row_id,
       (sum(CASE ftr WHEN 'H' THEN 3 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END) OVER home)::DOUBLE
           AS home_venue_points,
       (sum(fthg) OVER home)::DOUBLE AS home_venue_gf,
       (sum(ftag) OVER home)::DOUBLE AS home_venue_ga,
       (sum(CASE ftr WHEN 'A' THEN 3 WHEN 'D' THEN 1 WHEN 'H' THEN 0 END) OVER away)::DOUBLE
           AS away_venue_points,
       (sum(ftag) OVER away)::DOUBLE AS away_venue_gf,
       (sum(fthg) OVER away)::DOUBLE AS away_venue_ga
FROM (${clean_matches})
WINDOW home AS (PARTITION BY home_team ORDER BY match_date, away_team, row_id
                ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
       away AS (PARTITION BY away_team ORDER BY match_date, home_team, row_id
                ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
