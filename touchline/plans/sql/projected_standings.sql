WITH games AS (
    SELECT *, ${is_unplayed} AS is_open
    FROM (${listed_rows})
    WHERE league IS NOT NULL AND (is_open AND match_date > '2025-12-22' OR ftr IN ('H', 'D', 'A'))
    QUALIFY row_number() OVER (
        PARTITION BY match_date, home_team, away_team ORDER BY is_open, row_id DESC) = 1
), upcoming_matches AS (
    SELECT row_id AS fixture_id, match_date::VARCHAR AS match_date, home_team, away_team FROM games
), inputs AS (
    SELECT games.*, 'form_odds' AS model_name, ${feature_map} AS x
    FROM games JOIN (
        SELECT * REPLACE (7 AS home_rest_days, 7 AS away_rest_days) FROM (${upcoming_form})
    ) ON fixture_id = row_id
), matches AS (${predictions_of_inputs}), totals AS (
    SELECT league, season, team, count(points) AS played, count(*) FILTER (is_open) AS remaining,
           sum(coalesce(points, 0))::BIGINT AS points,
           round(sum(coalesce(
               points, 3 * if(is_home = 1, pred_proba_h, pred_proba_a) + pred_proba_d
           )), 6) AS expected_points
    FROM (${sides_of_matches}) GROUP BY league, season, team
)
SELECT *, (rank() OVER (competition ORDER BY expected_points DESC))::INT AS expected_place
FROM totals
WINDOW competition AS (PARTITION BY league, season)
QUALIFY sum(remaining) OVER competition > 0
