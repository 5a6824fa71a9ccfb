WITH scored AS (SELECT *, 'season_last_as_test' AS grp FROM (${holdout_predictions}))
SELECT grp AS split_name, n AS n_test, accuracy, f1_macro, log_loss,
       if(count(roc_auc) = 3, avg(roc_auc), NULL) AS roc_auc_ovr_macro,
       avg(average_precision) AS pr_auc_ovr_macro,
       sum(n_positive) FILTER (class_name = 'A') / n AS share_a,
       sum(n_positive) FILTER (class_name = 'D') / n AS share_d,
       sum(n_positive) FILTER (class_name = 'H') / n AS share_h
FROM (${metrics_of_scored}) JOIN (${auc_of_scored}) USING (grp)
GROUP BY grp, n, accuracy, f1_macro, log_loss
