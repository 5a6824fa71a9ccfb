WITH counts AS (
    SELECT class_name, count(*) FILTER (is_positive AND is_predicted) AS tp,
           count(*) FILTER (NOT is_positive) AS fp, count(*) FILTER (NOT is_predicted) AS fn
    FROM (${holdout_cases}) WHERE is_positive OR is_predicted GROUP BY class_name
), classes AS (
    SELECT class_name, if(tp = 0, 0, tp / (tp + fp)) AS precision_score,
           if(tp = 0, 0, tp / (tp + fn)) AS recall_score,
           2 * tp / (2 * tp + fp + fn) AS f1_score, tp + fn AS support
    FROM counts
)
FROM classes
UNION ALL
SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes
UNION ALL
SELECT 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes
