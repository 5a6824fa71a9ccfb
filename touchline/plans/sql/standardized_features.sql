WITH scaled AS (
    SELECT row_id, is_test, ftr,
           map_from_entries(list((feature, (coalesce(value, median) - mean) / deviation))) AS z
    FROM (${feature_values}) JOIN (${fit_preprocessing}) USING (feature)
    GROUP BY row_id, is_test, ftr
)
SELECT row_id, is_test,
       z['home_points_last5'] AS z_home_points_last5, z['home_gf_last5'] AS z_home_gf_last5,
       z['home_ga_last5'] AS z_home_ga_last5, z['home_rest_days'] AS z_home_rest_days,
       z['away_points_last5'] AS z_away_points_last5, z['away_gf_last5'] AS z_away_gf_last5,
       z['away_ga_last5'] AS z_away_ga_last5, z['away_rest_days'] AS z_away_rest_days,
       z['avgh'] AS z_avgh, z['avgd'] AS z_avgd, z['avga'] AS z_avga,
       CASE ftr WHEN 'A' THEN 0 WHEN 'D' THEN 1 ELSE 2 END AS label_index,
       (ftr = 'A')::INT AS is_a, (ftr = 'D')::INT AS is_d, (ftr = 'H')::INT AS is_h
FROM scaled
