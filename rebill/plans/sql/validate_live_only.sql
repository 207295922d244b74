-- passes: 1
SELECT * FROM st_unique
