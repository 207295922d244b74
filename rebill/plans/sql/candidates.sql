SELECT * FROM cand
