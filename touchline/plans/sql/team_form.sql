WITH matches AS (${clean_matches}) FROM (${form_of_matches})
