-- The probability that a scored row gave to its true_ftr.
CASE true_ftr WHEN 'A' THEN pred_proba_a WHEN 'D' THEN pred_proba_d WHEN 'H' THEN pred_proba_h END
