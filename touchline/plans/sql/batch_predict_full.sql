WITH inputs AS (
    SELECT upcoming_matches.*, 'form_odds' AS model_name, ${feature_map} AS x
    FROM upcoming_matches JOIN (${upcoming_form}) USING (fixture_id)
)
SELECT fixture_id, match_date, season, home_team, away_team, COLUMNS('^pred_')
FROM (${predictions_of_inputs})
