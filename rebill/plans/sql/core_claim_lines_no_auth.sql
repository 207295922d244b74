SELECT * FROM lines_na
