SELECT * FROM st_duplicate
