-- The season rows that name a match.
WITH raw AS (FROM season_rows) FROM (${listed_of_raw})
