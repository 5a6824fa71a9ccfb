SELECT (row_number() OVER (ORDER BY pred_proba_h DESC, fixture_id))::INT AS place,
       fixture_id, match_date, home_team, away_team, pred_ftr,
       pred_proba_h, pred_proba_d, pred_proba_a, pred_confidence, pred_margin
FROM (${batch_predict})
QUALIFY place <= 10
