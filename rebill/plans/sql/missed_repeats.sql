,
missed AS (
  SELECT DISTINCT rule, factura_id, fch_atencion, s_monto,
         codigo_iafa, ruc_proveedor, codigo_afiliado, s_factu, s_solben, s_tipo,
         nullif(translate(trim(codigo_iafa, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS p_iafa, nullif(translate(trim(ruc_proveedor, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS p_ruc, nullif(translate(trim(codigo_afiliado, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS p_afiliado,
         nullif(translate(trim(s_factu, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS p_factu, nullif(translate(trim(s_solben, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS p_solben,
         CASE WHEN regexp_full_match(nullif(translate(trim(s_tipo, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), '[0-9]+')
              THEN coalesce(nullif(ltrim(nullif(translate(trim(s_tipo, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), '0'), ''), '0') ELSE nullif(translate(trim(s_tipo, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') END AS p_tipo
  FROM step_cand WHERE factura_id NOT IN (SELECT factura_id FROM winners)
),
others AS (
  SELECT DISTINCT rule, factura_id, fch_atencion, s_monto,
         codigo_iafa, ruc_proveedor, codigo_afiliado, s_factu, s_solben, s_tipo,
         nullif(translate(trim(codigo_iafa, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS p_iafa, nullif(translate(trim(ruc_proveedor, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS p_ruc, nullif(translate(trim(codigo_afiliado, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS p_afiliado,
         nullif(translate(trim(s_factu, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS p_factu, nullif(translate(trim(s_solben, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS p_solben,
         CASE WHEN regexp_full_match(nullif(translate(trim(s_tipo, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), '[0-9]+')
              THEN coalesce(nullif(ltrim(nullif(translate(trim(s_tipo, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), '0'), ''), '0') ELSE nullif(translate(trim(s_tipo, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') END AS p_tipo
  FROM step_hist WHERE factura_id IS NOT NULL
)
SELECT m.factura_id, CAST(m.rule AS INTEGER) AS rule, list_sort(list(DISTINCT o.factura_id)) AS counterparts,
       bool_or(m.codigo_iafa = o.codigo_iafa AND m.ruc_proveedor = o.ruc_proveedor AND m.codigo_afiliado = o.codigo_afiliado
               AND m.s_factu = o.s_factu AND m.s_solben = o.s_solben AND m.s_tipo = o.s_tipo) AS exact
FROM missed m
JOIN others o
  ON o.rule = m.rule AND o.fch_atencion = m.fch_atencion AND o.s_monto = m.s_monto AND o.p_iafa = m.p_iafa AND o.p_ruc = m.p_ruc
 AND o.p_afiliado = m.p_afiliado AND o.p_factu = m.p_factu AND o.p_solben = m.p_solben AND o.p_tipo = m.p_tipo
WHERE o.factura_id <> m.factura_id
GROUP BY m.factura_id, m.rule
