, owners AS (
  SELECT nullif(lower(trim(codigo_iafa, ' ')), '') AS a, nullif(lower(trim(ruc_proveedor, ' ')), '') AS b,
         nullif(lower(trim(codigo_afiliado, ' ')), '') AS c, fch_atencion AS d, nullif(lower(trim(nro_factu, ' ')), '') AS e,
         nullif(lower(trim(nro_solben, ' ')), '') AS f, monto AS g, min(factura_id) AS found
  FROM lines GROUP BY ALL HAVING count(DISTINCT factura_id) = 1
),
ledger AS (
  SELECT *, core_factura_id IS NULL OR core_factura_id NOT IN (SELECT id FROM factura) AS needs FROM liquidacion
)
SELECT CASE WHEN o.found IS NOT NULL THEN o.found ELSE l.core_factura_id END AS core_factura_id, l.cliente, l.ruc, l.nro_factu,
       l.cod_titula, l.categoria, l.fch_atencion, l.nro_soli, l.tot_clini, l.tipo_impuesto, l.proceso, l.frecuencia,
       o.found IS NOT NULL AS recovered
FROM ledger l
LEFT JOIN owners o
  ON l.needs AND o.a = lower(trim(l.cliente, ' ')) AND o.b = lower(trim(l.ruc, ' '))
 AND o.c = lower(trim(l.cliente || '-' || l.cod_titula || '-' || l.categoria, ' ')) AND o.d = l.fch_atencion
 AND o.e = lower(trim(l.nro_factu, ' ')) AND o.f = lower(trim(l.nro_soli, ' ')) AND o.g = l.tot_clini
