-- The cleaned matches of the season files.
FROM (${listed_lines}) WHERE is_usable AND ftr IS NOT NULL
