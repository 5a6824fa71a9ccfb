-- Each held-out prediction once per class.
WITH scored AS (${holdout_predictions}) FROM (${cases_of_scored})
