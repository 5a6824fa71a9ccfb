SELECT feature, count(*) - count(value) AS n_missing, any_value(middle) AS median,
       avg(coalesce(value, middle)) AS mean,
       if(min(value) = max(value), 1, stddev_pop(coalesce(value, middle))) AS deviation
FROM (
    SELECT *, median(value) OVER (PARTITION BY feature) AS middle
    FROM (${feature_values}) WHERE NOT is_test
)
GROUP BY feature
