SELECT class_name, least(floor(10 * proba), 9)::INT AS bin_no, count(*) AS n_matches,
       avg(proba) AS mean_proba, avg(is_positive::INT) AS observed_share,
       avg(pow(proba - is_positive::INT, 2)) AS brier
FROM (${holdout_cases})
GROUP BY class_name, bin_no
