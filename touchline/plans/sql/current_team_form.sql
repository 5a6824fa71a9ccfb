WITH matches AS (${clean_matches}) FROM (${current_form_of_matches})
