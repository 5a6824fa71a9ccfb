WITH inputs AS (
    SELECT ftr AS true_ftr, ${feature_map} AS x,
           unnest((SELECT list(model_name) FROM saved_models)) AS model_name
    FROM (${labelled_history}) WHERE is_test
), scored AS (SELECT *, model_name AS grp FROM (${predictions_of_inputs}))
SELECT grp AS model_name, n AS n_test, accuracy, f1_macro, log_loss,
       (row_number() OVER (ORDER BY log_loss, grp))::INT AS place
FROM (${metrics_of_scored})
