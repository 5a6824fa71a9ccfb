WITH matches AS (${clean_matches}), names AS (
    SELECT team, count(*) AS n_appearances,
           trim(regexp_replace(upper(strip_accents(team)), '[\pZ\t-\r\x{85}]+', ' ', 'g')) AS folded
    FROM (${sides_of_matches}) GROUP BY team
)
SELECT team, first(team) OVER (PARTITION BY folded ORDER BY n_appearances DESC, team) AS usual_name,
       n_appearances, count(*) OVER (PARTITION BY folded) AS n_variants
FROM names
QUALIFY n_variants > 1
