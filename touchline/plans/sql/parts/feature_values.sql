-- The labelled history with a row per match and feature.
FROM (${labelled_history})
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('_last5|_rest_days|^avg')))
