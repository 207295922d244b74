SELECT * FROM st_reset
