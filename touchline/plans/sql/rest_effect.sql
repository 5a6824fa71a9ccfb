SELECT CASE WHEN home_rest_days < 4 THEN '0-3' WHEN home_rest_days < 7 THEN '4-6'
            WHEN home_rest_days < 14 THEN '7-13' ELSE '14+' END AS home_rest,
       CASE WHEN away_rest_days < 4 THEN '0-3' WHEN away_rest_days < 7 THEN '4-6'
            WHEN away_rest_days < 14 THEN '7-13' ELSE '14+' END AS away_rest,
       count(*) AS n_matches, avg((ftr = 'H')::INT) AS share_h, avg((ftr = 'D')::INT) AS share_d,
       avg((ftr = 'A')::INT) AS share_a
FROM (${labelled_history})
GROUP BY home_rest, away_rest
