SELECT * FROM core_x
