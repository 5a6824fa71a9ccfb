WITH inputs AS (
    SELECT {'league': league, 'season': season} AS grp, ftr AS true_ftr,
           'form_odds' AS model_name, ${feature_map} AS x
    FROM (${labelled_history}) JOIN (SELECT row_id, league FROM season_rows) USING (row_id)
), scored AS (${predictions_of_inputs})
SELECT grp.league, grp.season, n AS n_matches, accuracy, f1_macro, log_loss,
       if(count(roc_auc) = 3, avg(roc_auc), NULL) AS roc_auc_ovr_macro
FROM (${metrics_of_scored}) JOIN (${auc_of_scored}) USING (grp)
GROUP BY ALL
