WITH inputs AS (
    SELECT *, ftr AS true_ftr, 1 / avgh + 1 / avgd + 1 / avga AS overround,
           'odds_only' AS model_name, ${odds_map} AS x
    FROM (${labelled_matches}) WHERE avgh > 1 AND avgd > 1 AND avga > 1
), market AS (
    SELECT *, 1 / avga / overround AS pred_proba_a, 1 / avgd / overround AS pred_proba_d,
           1 / avgh / overround AS pred_proba_h,
           CASE least(avgh, avgd, avga)
               WHEN avga THEN 'A' WHEN avgd THEN 'D' ELSE 'H' END AS pred_ftr
    FROM inputs
)
FROM (
    SELECT season, count(*) AS n_matches, avg(overround) AS mean_overround,
           avg((true_ftr = pred_ftr)::INT) AS market_accuracy, avg(${match_loss}) AS market_log_loss
    FROM market GROUP BY season
) JOIN (
    SELECT season, avg((true_ftr = pred_ftr)::INT) AS model_accuracy,
           avg(${match_loss}) AS model_log_loss
    FROM (${predictions_of_inputs}) GROUP BY season
) USING (season)
