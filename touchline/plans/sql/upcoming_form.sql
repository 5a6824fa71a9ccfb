WITH matches AS (${clean_matches}), day_ends AS (
    SELECT team, match_date, (sum(points) OVER last_five)::DOUBLE AS points,
           (sum(gf) OVER last_five)::DOUBLE AS gf, (sum(ga) OVER last_five)::DOUBLE AS ga
    FROM (${sides_of_matches})
    WINDOW appearances AS (PARTITION BY team ORDER BY match_date, is_home DESC, opponent, row_id),
           last_five AS (appearances ROWS 4 PRECEDING)
    QUALIFY lead(match_date) OVER appearances IS DISTINCT FROM match_date
), f AS (
    SELECT fixture_id, ${match_day} AS match_date, home_team, away_team FROM upcoming_matches
)
SELECT f.*,
       h.points AS home_points_last5, h.gf AS home_gf_last5, h.ga AS home_ga_last5,
       if(f.match_date IS NULL OR home_team IS NULL, NULL,
          coalesce(f.match_date - h.match_date, 7))::DOUBLE AS home_rest_days,
       a.points AS away_points_last5, a.gf AS away_gf_last5, a.ga AS away_ga_last5,
       if(f.match_date IS NULL OR away_team IS NULL, NULL,
          coalesce(f.match_date - a.match_date, 7))::DOUBLE AS away_rest_days
FROM f
ASOF LEFT JOIN day_ends AS h ON h.team = f.home_team AND f.match_date > h.match_date
ASOF LEFT JOIN day_ends AS a ON a.team = f.away_team AND f.match_date > a.match_date
