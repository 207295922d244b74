SELECT * FROM st_in_process
