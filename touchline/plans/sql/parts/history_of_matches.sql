-- Each of "matches" with both sides' form.
WITH form AS (${form_of_matches})
SELECT m.row_id, m.match_date, m.season, m.home_team, m.away_team, m.ftr, m.avgh, m.avgd, m.avga,
       h.points_last5 AS home_points_last5, h.gf_last5 AS home_gf_last5,
       h.ga_last5 AS home_ga_last5, h.rest_days AS home_rest_days,
       a.points_last5 AS away_points_last5, a.gf_last5 AS away_gf_last5,
       a.ga_last5 AS away_ga_last5, a.rest_days AS away_rest_days
FROM matches AS m
JOIN form AS h ON h.row_id = m.row_id AND h.is_home = 1
JOIN form AS a ON a.row_id = m.row_id AND a.is_home = 0
