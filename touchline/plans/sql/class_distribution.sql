SELECT league, season, ftr, count(*) AS n_matches,
       count(*) / sum(count(*)) OVER (PARTITION BY league, season) AS share
FROM (${labelled_matches})
GROUP BY league, season, ftr
