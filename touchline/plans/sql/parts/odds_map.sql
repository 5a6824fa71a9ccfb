-- A row's odds by feature name.
MAP {'avgh': avgh, 'avgd': avgd, 'avga': avga}
