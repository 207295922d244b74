SELECT * FROM cand_na
