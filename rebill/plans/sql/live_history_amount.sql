SELECT * FROM live_amt
