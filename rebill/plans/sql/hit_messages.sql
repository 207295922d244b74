SELECT DISTINCT factura_id, CAST(pass AS INTEGER) AS pass, CAST(rule AS INTEGER) AS rule, message FROM hit_rows
