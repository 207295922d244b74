,
audit_cand AS (
  SELECT r.rule, c.factura_id, c.codigo_iafa, c.ruc_proveedor, c.codigo_afiliado, c.fch_atencion,
         CASE WHEN r.rule = 1 THEN c.nro_factu ELSE '-' END AS s_factu,
         c.nro_solben AS s_solben,
         CASE WHEN r.rule = 3 THEN 0 ELSE c.monto END AS s_monto,
         CASE WHEN r.rule = 3 THEN c.tipo_impuesto ELSE '-' END AS s_tipo
  FROM lines c, (VALUES (1), (2), (3)) r(rule)
  WHERE c.id_estado IN (9, 10, 13, 15, 16, 17, 18)
  UNION ALL
  SELECT 4, c.factura_id, c.codigo_iafa, c.ruc_proveedor, c.codigo_afiliado, c.fch_atencion, '-', '-', c.monto, c.tipo_impuesto
  FROM lines_na c
  WHERE c.id_estado IN (9, 10, 13, 15, 16, 17, 18)
),
audit_hist AS (SELECT * FROM step_hist WHERE pass = 3),
audit_groups AS (
  SELECT rule, codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, s_factu, s_solben, s_monto, s_tipo,
         count(factura_id) AS n
  FROM audit_hist GROUP BY ALL
),
audit_rows AS (
  SELECT c.*, g.n FROM audit_cand c
  JOIN audit_groups g
    ON g.rule = c.rule AND g.codigo_iafa = c.codigo_iafa AND g.ruc_proveedor = c.ruc_proveedor
   AND g.codigo_afiliado = c.codigo_afiliado AND g.fch_atencion = c.fch_atencion AND g.s_factu = c.s_factu
   AND g.s_solben = c.s_solben AND g.s_monto = c.s_monto AND g.s_tipo = c.s_tipo
  WHERE g.n > 1
),
audit_pairs AS (
  SELECT DISTINCT h.factura_id, h.rule, s.factura_id AS other
  FROM audit_rows h
  JOIN audit_hist s
    ON s.rule = h.rule AND s.codigo_iafa = h.codigo_iafa AND s.ruc_proveedor = h.ruc_proveedor
   AND s.codigo_afiliado = h.codigo_afiliado AND s.fch_atencion = h.fch_atencion AND s.s_factu = h.s_factu
   AND s.s_solben = h.s_solben AND s.s_monto = h.s_monto AND s.s_tipo = h.s_tipo
  WHERE s.factura_id IS NOT NULL AND s.factura_id <> h.factura_id
)
SELECT h.factura_id, CAST(h.rule AS INTEGER) AS rule, h.n, coalesce(cp.counterparts, CAST([] AS BIGINT[])) AS counterparts
FROM (SELECT factura_id, rule, max(n) AS n FROM audit_rows GROUP BY ALL) h
LEFT JOIN (SELECT factura_id, rule, list_sort(list(DISTINCT other)) AS counterparts FROM audit_pairs GROUP BY ALL) cp
  ON cp.factura_id = h.factura_id AND cp.rule = h.rule
