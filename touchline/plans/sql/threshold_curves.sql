WITH counts AS (
    SELECT class_name, threshold_permille,
           count(*) FILTER (is_positive AND proba >= threshold_permille / 1000) AS tp,
           count(*) FILTER (NOT is_positive AND proba >= threshold_permille / 1000) AS fp,
           count(*) FILTER (is_positive) AS positives,
           count(*) FILTER (NOT is_positive) AS negatives
    FROM (SELECT *, unnest(range(1000))::INT AS threshold_permille FROM (${holdout_cases}))
    GROUP BY class_name, threshold_permille
)
SELECT class_name, threshold_permille, tp AS n_true_positive, fp AS n_false_positive,
       tp / nullif(positives, 0) AS recall_score, fp / nullif(negatives, 0) AS false_positive_rate,
       tp / nullif(tp + fp, 0) AS precision_score
FROM counts
