WITH candidates AS (
    SELECT *, ${is_unplayed} AS is_open, row_number() OVER (
        PARTITION BY file_name ORDER BY match_date, home_team, away_team, row_id) AS place
    FROM (${listed_rows})
)
SELECT request_id, row_id, match_date::VARCHAR AS match_date, home_team, away_team, avgh, avgd, avga
FROM (${parsed_requests}) JOIN candidates USING (file_name)
WHERE n_selectors = 1
  AND ((place + 8) // 9 = round_no
       OR match_date BETWEEN first_day AND last_day
       OR (unplayed_only AND is_open))
