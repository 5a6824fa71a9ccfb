WITH served AS (SELECT request_id, count(*) AS n FROM (${fixtures_for_requests}) GROUP BY ALL)
SELECT request_id,
       CASE WHEN n_selectors <> 1 THEN 'selector_count'
            WHEN file_name NOT IN (SELECT file_name FROM season_rows) THEN 'file_not_found'
            WHEN round_no < 1 THEN 'bad_round'
            WHEN date_from IS NOT NULL AND (first_day IS NULL OR last_day IS NULL) THEN 'bad_window'
            WHEN n IS NULL THEN 'no_matches'
            ELSE 'ok' END AS status,
       coalesce(n, 0) AS n_selected
FROM (${parsed_requests}) LEFT JOIN served USING (request_id)
