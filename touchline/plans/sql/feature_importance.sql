WITH usual AS (${holdout_predictions}), inputs AS (
    SELECT * REPLACE (map_concat(x, MAP {grp: NULL::DOUBLE}) AS x), 'form_odds' AS model_name
    FROM (
        SELECT true_ftr, pred_ftr AS usual_ftr, ${feature_map} AS x, unnest(map_keys(x)) AS grp
        FROM usual
    )
), scored AS (${predictions_of_inputs})
SELECT grp AS feature, avg((true_ftr = pred_ftr)::INT) AS accuracy, avg(${match_loss}) AS log_loss,
       log_loss / (SELECT avg(${match_loss}) FROM usual) AS loss_ratio,
       count(*) FILTER (pred_ftr <> usual_ftr) AS n_changed
FROM scored
GROUP BY grp
