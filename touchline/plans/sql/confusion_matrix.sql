WITH cells AS (
    SELECT true_ftr, unnest(['A', 'D', 'H']) AS pred_ftr
    FROM (SELECT unnest(['A', 'D', 'H']) AS true_ftr)
)
SELECT true_ftr, pred_ftr, count(row_id) AS n_matches
FROM cells LEFT JOIN (${holdout_predictions}) USING (true_ftr, pred_ftr)
GROUP BY true_ftr, pred_ftr
