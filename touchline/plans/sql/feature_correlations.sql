WITH features AS (${feature_values}), cells AS (
    SELECT row_id, feature AS name, value FROM features
    UNION
    SELECT row_id, 'home_result', CASE ftr WHEN 'H' THEN 1 WHEN 'D' THEN 0 ELSE -1 END FROM features
)
SELECT a.name AS variable_a, b.name AS variable_b, count(a.value + b.value) AS n_pairs,
       nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.name < b.name
GROUP BY a.name, b.name
