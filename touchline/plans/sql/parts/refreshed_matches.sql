-- The cleaned matches once every updated match is replaced by its winning update.
WITH winners AS (${winning_updates}), merged AS (
    SELECT 'season_rows' AS source_table, row_id AS source_id, * EXCLUDE (row_id)
    FROM (${clean_matches}) ANTI JOIN winners USING (match_date, home_team, away_team)
    UNION ALL BY NAME
    SELECT 'match_updates' AS source_table, update_id AS source_id, *
    FROM winners WHERE NOT withdrawn AND ftr IS NOT NULL
)
SELECT *, row_number() OVER (ORDER BY source_id, source_table) AS row_id FROM merged
