WITH loaded AS (SELECT row_id, file_name, ${match_day} AS parsed FROM season_rows)
SELECT loaded.file_name,
       count(*) AS n_rows,
       count(*) FILTER (parsed IS NULL) AS n_bad_date,
       count(ftr) AS n_kept,
       count(*) FILTER (ftr NOT IN ('H', 'D', 'A')) AS n_unknown_code,
       count(ftr) FILTER (fthg IS NULL OR ftag IS NULL) AS n_no_goals,
       count(*) FILTER (
           CASE ftr WHEN 'H' THEN fthg <= ftag WHEN 'D' THEN fthg <> ftag
                    WHEN 'A' THEN fthg >= ftag END
       ) AS n_contradictory,
       count(ftr) FILTER (avgh IS NULL OR avgd IS NULL OR avga IS NULL) AS n_no_odds,
       count(*) FILTER (avgh <= 1 OR avgd <= 1 OR avga <= 1) AS n_bad_odds
FROM loaded LEFT JOIN (${clean_matches}) USING (row_id)
GROUP BY loaded.file_name
