-- Each team's form after all of "matches".
SELECT team, count(*) AS n_matches, max(match_date) AS last_date,
       any_value(opponent) FILTER (age = 1) AS last_opponent,
       (sum(points) FILTER (age <= 5))::DOUBLE AS points_last5,
       (sum(gf) FILTER (age <= 5))::DOUBLE AS gf_last5,
       (sum(ga) FILTER (age <= 5))::DOUBLE AS ga_last5,
       string_agg(CASE points WHEN 3 THEN 'W' WHEN 1 THEN 'D' WHEN 0 THEN 'L' ELSE '?' END, ''
                  ORDER BY age DESC) FILTER (age <= 5) AS form_letters
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY team ORDER BY match_date DESC, is_home, opponent DESC, row_id DESC) AS age
    FROM (${sides_of_matches})
)
GROUP BY team
