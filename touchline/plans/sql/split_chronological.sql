SELECT row_id, match_date, ftr,
       row_number() OVER (ORDER BY match_date, home_team, away_team, row_id)
           > 4 * count(*) OVER () // 5 AS is_test
FROM (${labelled_matches})
