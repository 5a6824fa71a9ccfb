-- A row's eleven features by name.
MAP {'home_points_last5': home_points_last5, 'home_gf_last5': home_gf_last5,
     'home_ga_last5': home_ga_last5, 'home_rest_days': home_rest_days,
     'away_points_last5': away_points_last5, 'away_gf_last5': away_gf_last5,
     'away_ga_last5': away_ga_last5, 'away_rest_days': away_rest_days,
     'avgh': avgh, 'avgd': avgd, 'avga': avga}
