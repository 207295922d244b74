SELECT * FROM ledger_x
