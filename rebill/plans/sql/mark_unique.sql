SELECT * FROM st_unique
