SELECT h.ruc_proveedor, h.nro_factu, count(*) AS count
FROM ledger_x h
WHERE h.ruc_proveedor IS NOT NULL AND h.nro_factu IS NOT NULL
  AND EXISTS (SELECT 1 FROM atenciones_lote b WHERE b.ruc_proveedor = h.ruc_proveedor AND b.nro_factu = h.nro_factu)
GROUP BY h.ruc_proveedor, h.nro_factu
HAVING count(*) > 1
