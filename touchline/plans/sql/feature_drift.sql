WITH cells AS (${feature_values}), distances AS (
    SELECT feature, max(abs(train_share - test_share)) AS ks_distance
    FROM (
        SELECT feature,
               count_if(NOT is_test) OVER up_to / nullif(count_if(NOT is_test) OVER whole, 0)
                   AS train_share,
               count_if(is_test) OVER up_to / nullif(count_if(is_test) OVER whole, 0) AS test_share
        FROM cells WHERE value IS NOT NULL
        WINDOW whole AS (PARTITION BY feature), up_to AS (whole ORDER BY value)
    )
    GROUP BY feature
)
FROM (
    SELECT feature,
           avg((value IS NULL)::INT) FILTER (NOT is_test) AS train_null_share,
           avg((value IS NULL)::INT) FILTER (is_test) AS test_null_share,
           avg(value) FILTER (NOT is_test) AS train_mean, avg(value) FILTER (is_test) AS test_mean
    FROM cells GROUP BY feature
) LEFT JOIN distances USING (feature)
