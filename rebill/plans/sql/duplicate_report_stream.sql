SELECT k.codigo_afiliado, k.monto, k.nro_solben, k.ruc_proveedor,
       (SELECT count(*) FROM ledger_x h WHERE h.codigo_afiliado = k.codigo_afiliado AND h.monto = k.monto
           AND h.nro_solben = k.nro_solben AND h.ruc_proveedor = k.ruc_proveedor)
       + k.batch_rows AS count
FROM (SELECT codigo_afiliado, monto, nro_solben, ruc_proveedor, count(*) AS batch_rows
      FROM atenciones_lote
      WHERE codigo_afiliado IS NOT NULL AND monto IS NOT NULL AND nro_solben IS NOT NULL AND ruc_proveedor IS NOT NULL
      GROUP BY ALL) k
WHERE count > 1
