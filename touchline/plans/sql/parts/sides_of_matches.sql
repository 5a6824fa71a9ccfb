-- A home and an away row for each of "matches".
SELECT *, 1 AS is_home, home_team AS team, away_team AS opponent, fthg AS gf, ftag AS ga,
       CASE ftr WHEN 'H' THEN 3 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END AS points
FROM matches
UNION ALL
SELECT *, 0, away_team, home_team, ftag, fthg,
       CASE ftr WHEN 'A' THEN 3 WHEN 'D' THEN 1 WHEN 'H' THEN 0 END
FROM matches
