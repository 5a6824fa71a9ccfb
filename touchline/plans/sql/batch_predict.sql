WITH inputs AS (SELECT *, 'odds_only' AS model_name, ${odds_map} AS x FROM upcoming_matches)
SELECT fixture_id, match_date, season, home_team, away_team, COLUMNS('^pred_')
FROM (${predictions_of_inputs})
