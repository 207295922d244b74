SELECT * FROM live_inv
