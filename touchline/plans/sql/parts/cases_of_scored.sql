-- Each of "scored" once per class.
SELECT *, true_ftr = class_name AS is_positive, pred_ftr = class_name AS is_predicted
FROM (
    SELECT *, unnest(['A', 'D', 'H']) AS class_name,
           unnest([pred_proba_a, pred_proba_d, pred_proba_h]) AS proba
    FROM scored
)
