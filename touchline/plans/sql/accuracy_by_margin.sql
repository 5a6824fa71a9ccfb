WITH trials AS (
    SELECT true_ftr = pred_ftr AS is_correct,
           list_sort([pred_proba_a, pred_proba_d, pred_proba_h]) AS p,
           unnest(range(0, 100, 5))::INT AS min_margin_pct
    FROM (${holdout_predictions})
)
SELECT min_margin_pct, count(*) FILTER (is_clear) AS n_matches, avg(is_clear::INT) AS coverage,
       avg(is_correct::INT) FILTER (is_clear) AS accuracy,
       avg(p[3]) FILTER (is_clear) AS mean_confidence
FROM (SELECT *, p[3] - p[2] >= min_margin_pct / 100 AS is_clear FROM trials)
GROUP BY min_margin_pct
