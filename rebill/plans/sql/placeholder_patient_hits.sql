, codes AS (
  SELECT codigo_afiliado FROM liqtempo WHERE codigo_afiliado IS NOT NULL
  GROUP BY codigo_afiliado HAVING count(*) * 100 >= (SELECT count(*) FROM liqtempo)
)
SELECT h.codigo_iafa, CAST(h.pass AS INTEGER) AS pass, CAST(h.rule AS INTEGER) AS rule,
       count(DISTINCT h.factura_id) AS invoices,
       count(DISTINCT h.factura_id) FILTER (WHERE s.factura_id <> h.factura_id) AS with_counterpart
FROM hit_rows h
JOIN step_hist s
  ON s.pass = h.pass AND s.rule = h.rule AND s.codigo_iafa = h.codigo_iafa AND s.ruc_proveedor = h.ruc_proveedor
 AND s.codigo_afiliado = h.codigo_afiliado AND s.fch_atencion = h.fch_atencion AND s.s_factu = h.s_factu
 AND s.s_solben = h.s_solben AND s.s_monto = h.s_monto AND s.s_tipo = h.s_tipo
WHERE h.codigo_afiliado IN (SELECT codigo_afiliado FROM codes)
GROUP BY h.codigo_iafa, h.pass, h.rule
