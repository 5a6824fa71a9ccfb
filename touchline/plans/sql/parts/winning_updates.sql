-- The last published update of each match.
FROM (${listed_updates})
QUALIFY row_number() OVER (
    PARTITION BY match_date, home_team, away_team ORDER BY published_at DESC, update_id DESC) = 1
