WITH inputs AS (
    SELECT *, 'form_odds' AS model_name, ${feature_map} AS x
    FROM (${labelled_history}) WHERE is_test
)
SELECT row_id, match_date, home_team, away_team, season, COLUMNS('_last5|_rest_days'),
       avgh, avgd, avga, ftr AS true_ftr, pred_ftr, pred_proba_a, pred_proba_d, pred_proba_h
FROM (${predictions_of_inputs})
