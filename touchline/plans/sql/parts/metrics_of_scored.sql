-- The headline metrics of "scored" for each value of its column grp.
SELECT grp, n, accuracy, f1_macro, log_loss
FROM (
    SELECT grp, count(*) AS n, avg((true_ftr = pred_ftr)::INT) AS accuracy,
           avg(${match_loss}) AS log_loss
    FROM scored GROUP BY grp
) JOIN (
    SELECT grp, avg(f1) AS f1_macro
    FROM (
        SELECT grp, 2 * count_if(is_positive AND is_predicted)
                    / (count_if(is_positive) + count_if(is_predicted)) AS f1
        FROM (${cases_of_scored}) WHERE is_positive OR is_predicted GROUP BY grp, class_name
    )
    GROUP BY grp
) USING (grp)
