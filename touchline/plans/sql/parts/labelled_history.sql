-- The history rows with a known result, marking the latest season.
SELECT *, season = max(season) OVER () AS is_test
FROM (${build_history}) WHERE ftr IN ('H', 'D', 'A')
