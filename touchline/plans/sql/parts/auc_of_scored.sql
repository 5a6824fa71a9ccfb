-- The ROC AUC (from rank sums) and average precision of "scored", per grp and class.
SELECT grp, class_name,
       count_if(is_positive)::BIGINT AS n_positive, count_if(NOT is_positive)::BIGINT AS n_negative,
       (sum(mid_rank) FILTER (is_positive) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS roc_auc,
       coalesce(avg(precision_here) FILTER (is_positive), 0) AS average_precision
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(is_positive::INT) OVER (PARTITION BY grp, class_name ORDER BY proba DESC)
               AS precision_here
    FROM (${cases_of_scored})
    WINDOW rising AS (PARTITION BY grp, class_name ORDER BY proba)
)
GROUP BY grp, class_name
