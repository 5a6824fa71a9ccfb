WITH scored AS (SELECT *, 0 AS grp FROM (${holdout_predictions}))
SELECT * EXCLUDE (grp) FROM (${auc_of_scored})
