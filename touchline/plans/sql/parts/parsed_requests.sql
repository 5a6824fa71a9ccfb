-- The fixture requests with their number of selectors and their bounds as days.
SELECT *,
       (round_no IS NOT NULL)::INT + (date_from IS NOT NULL)::INT + unplayed_only::INT
           AS n_selectors,
       if(regexp_full_match(date_from, '\d{4}-\d\d-\d\d'), TRY_CAST(date_from AS DATE), NULL)
           AS first_day,
       if(regexp_full_match(date_to, '\d{4}-\d\d-\d\d'), TRY_CAST(date_to AS DATE), NULL)
           AS last_day
FROM fixture_requests
