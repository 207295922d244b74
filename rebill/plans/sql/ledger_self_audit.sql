SELECT codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, nro_solben, monto, count(*) AS n,
       list_sort(list(DISTINCT factura_id)) AS factura_ids
FROM ledger_x
WHERE factura_id IS NOT NULL AND codigo_iafa IS NOT NULL AND ruc_proveedor IS NOT NULL AND codigo_afiliado IS NOT NULL
  AND fch_atencion IS NOT NULL AND nro_solben IS NOT NULL AND monto IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
