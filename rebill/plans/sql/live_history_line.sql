SELECT * FROM live_line
