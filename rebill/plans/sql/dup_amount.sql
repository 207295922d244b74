SELECT factura_id, n, counterparts FROM all_hits WHERE pass = 1 AND rule = 4
