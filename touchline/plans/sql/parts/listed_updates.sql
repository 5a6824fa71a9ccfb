-- The updates that name a match, without repeated deliveries.
WITH raw AS (SELECT DISTINCT * FROM match_updates) FROM (${listed_of_raw})
