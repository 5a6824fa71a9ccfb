-- The cleaned matches with a known result.
FROM (${clean_matches}) WHERE ftr IN ('H', 'D', 'A')
