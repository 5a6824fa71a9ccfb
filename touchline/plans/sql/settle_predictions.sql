WITH inputs AS (
    SELECT *, 'odds_only' AS model_name, ${odds_map} AS x FROM (${listed_rows}) WHERE ${is_unplayed}
), outcomes AS (
    SELECT match_date, home_team, away_team, withdrawn,
           if(NOT withdrawn AND ftr IN ('H', 'D', 'A'), ftr, NULL) AS true_ftr
    FROM (${winning_updates})
)
SELECT row_id, pred_ftr,
       CASE WHEN withdrawn THEN 'withdrawn' WHEN true_ftr IS NULL THEN 'pending'
            ELSE 'settled' END AS status,
       true_ftr, true_ftr = pred_ftr AS is_correct, ${true_probability} AS true_proba
FROM (${predictions_of_inputs}) LEFT JOIN outcomes USING (match_date, home_team, away_team)
