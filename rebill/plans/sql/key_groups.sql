SELECT h.codigo_iafa, h.ruc_proveedor, h.codigo_afiliado, h.fch_atencion, h.nro_solben, h.monto,
       count(h.factura_id) AS n,
       coalesce(list_sort(list(DISTINCT h.factura_id) FILTER (WHERE h.factura_id IS NOT NULL)), CAST([] AS BIGINT[])) AS factura_ids
FROM live_line h
JOIN (SELECT DISTINCT codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, nro_solben, monto FROM cand) k
  ON k.codigo_iafa = h.codigo_iafa AND k.ruc_proveedor = h.ruc_proveedor AND k.codigo_afiliado = h.codigo_afiliado
 AND k.fch_atencion = h.fch_atencion AND k.nro_solben = h.nro_solben AND k.monto = h.monto
GROUP BY ALL
