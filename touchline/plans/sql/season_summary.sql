SELECT *, coalesce(season = max(season) FILTER (n_labelled > 0) OVER (), false) AS is_test
FROM (
    SELECT season, count(*) AS n_matches, count(*) FILTER (ftr IN ('H', 'D', 'A')) AS n_labelled,
           count(avgh) FILTER (avgd IS NOT NULL AND avga IS NOT NULL) AS n_with_odds,
           list_unique(list(home_team) || list(away_team))::BIGINT AS n_teams,
           min(match_date) AS first_date, max(match_date) AS last_date
    FROM (${clean_matches}) GROUP BY season
)
