SELECT * FROM all_hits
