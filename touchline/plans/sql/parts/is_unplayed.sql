-- Whether ftr is null or only white space.
regexp_full_match(coalesce(ftr, ''), '[\pZ\t-\r\x{85}]*')
