-- Shared views of the reference SQL: claim lines, requests, candidates and
-- history of the bundled data (books closed 2026-03-31, so live history holds
-- rows created in 2025 and 2026; snapshots hold the years 2019 to 2025).
lines AS (
  SELECT f.id AS factura_id, l.id AS line_id, f.id_estado, l.id_estado AS line_estado,
         f.created_at, l.created_at AS line_created_at, f.fecha_envio_iafa,
         l.codigo_iafa, p.ruc_proveedor, p.nro_factura_std AS nro_factu, l.codigo_afiliado,
         l.fecha AS fch_atencion,
         CASE WHEN a.code_solben IS NULL OR a.code_solben = '' THEN a.nro_autoriza ELSE a.code_solben END AS nro_solben,
         f.monto, l.tipo_impuesto_id AS tipo_impuesto
  FROM factura f
  JOIN liqtempo l ON l.factura_id = f.id
  JOIN liqtempo_solben a ON a.liqtempo_id = l.id
  JOIN factura_proveedor p ON p.factura_id = f.id
),
lines_na AS (
  SELECT f.id AS factura_id, l.id AS line_id, f.id_estado, l.id_estado AS line_estado,
         f.created_at, l.created_at AS line_created_at, f.fecha_envio_iafa,
         l.codigo_iafa, p.ruc_proveedor, p.nro_factura_std AS nro_factu, l.codigo_afiliado,
         l.fecha AS fch_atencion, f.monto, l.tipo_impuesto_id AS tipo_impuesto
  FROM factura f
  JOIN liqtempo l ON l.factura_id = f.id
  JOIN factura_proveedor p ON p.factura_id = f.id
),
req AS (
  SELECT DISTINCT factura_id FROM solicitudes_validacion WHERE operation = 'validate'
),
cand AS (
  SELECT factura_id, codigo_iafa, ruc_proveedor, nro_factu, codigo_afiliado, fch_atencion,
         nro_solben, monto, tipo_impuesto, id_estado
  FROM lines
  WHERE factura_id IN (SELECT factura_id FROM req)
    AND factura_id IN (SELECT factura_id FROM factura_validaciones)
),
cand_na AS (
  SELECT factura_id, codigo_iafa, ruc_proveedor, nro_factu, codigo_afiliado, fch_atencion,
         monto, tipo_impuesto, id_estado
  FROM lines_na
  WHERE factura_id IN (SELECT factura_id FROM req)
    AND factura_id IN (SELECT factura_id FROM factura_validaciones)
),
live_inv AS (
  SELECT factura_id, codigo_iafa, ruc_proveedor, nro_factu, codigo_afiliado, fch_atencion,
         nro_solben, monto, tipo_impuesto
  FROM lines
  WHERE id_estado IN (9, 10, 13, 15, 16, 17, 18)
    AND created_at >= TIMESTAMP '2025-01-01 00:00:00' AND created_at < TIMESTAMP '2027-01-01 00:00:00'
),
live_line AS (
  SELECT factura_id, codigo_iafa, ruc_proveedor, nro_factu, codigo_afiliado, fch_atencion,
         nro_solben, monto, tipo_impuesto
  FROM lines
  WHERE line_estado IN (9, 10, 13, 15, 16, 17, 18)
    AND line_created_at >= TIMESTAMP '2025-01-01 00:00:00' AND line_created_at < TIMESTAMP '2027-01-01 00:00:00'
),
live_amt AS (
  SELECT factura_id, codigo_iafa, ruc_proveedor, nro_factu, codigo_afiliado, fch_atencion,
         monto, tipo_impuesto
  FROM lines_na
  WHERE line_estado IN (9, 10, 13, 15, 16, 17, 18)
    AND line_created_at >= TIMESTAMP '2025-01-01 00:00:00' AND line_created_at < TIMESTAMP '2027-01-01 00:00:00'
),
core_x AS (
  SELECT factura_id, codigo_iafa, ruc_proveedor, nro_factu, codigo_afiliado, fch_atencion,
         nro_solben, monto, tipo_impuesto, CAST(year(fecha_envio_iafa) AS INTEGER) AS snapshot_year
  FROM lines
  WHERE id_estado IN (16, 17) AND year(fecha_envio_iafa) BETWEEN 2019 AND 2025
),
ledger_x AS (
  SELECT core_factura_id AS factura_id, cliente AS codigo_iafa, ruc AS ruc_proveedor, nro_factu,
         cliente || '-' || cod_titula || '-' || categoria AS codigo_afiliado, fch_atencion,
         nro_soli AS nro_solben, tot_clini AS monto, tipo_impuesto,
         CAST(year(proceso) AS INTEGER) AS snapshot_year
  FROM liquidacion
  WHERE frecuencia = 0 AND year(proceso) BETWEEN 2019 AND 2025
),
-- History of every (pass, rule) step with the rule key in fixed slots; a slot
-- the rule does not use holds '-' (or 0 for the amount).
step_hist AS (
  SELECT 1 AS pass, 1 AS rule, factura_id, codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion,
         nro_factu AS s_factu, nro_solben AS s_solben, monto AS s_monto, '-' AS s_tipo FROM live_inv
  UNION ALL SELECT 1, 2, factura_id, codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, '-', nro_solben, monto, '-' FROM live_line
  UNION ALL SELECT 1, 3, factura_id, codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, '-', nro_solben, 0, tipo_impuesto FROM live_line
  UNION ALL SELECT 1, 4, factura_id, codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, '-', '-', monto, tipo_impuesto FROM live_amt
  UNION ALL SELECT 2, 1, factura_id, codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, nro_factu, nro_solben, monto, '-' FROM core_x
  UNION ALL SELECT 2, 2, factura_id, codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, '-', nro_solben, monto, '-' FROM core_x
  UNION ALL SELECT 2, 3, factura_id, codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, '-', nro_solben, 0, tipo_impuesto FROM core_x
  UNION ALL SELECT 2, 4, factura_id, codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, '-', '-', monto, tipo_impuesto FROM core_x
  UNION ALL SELECT 3, 1, factura_id, codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, nro_factu, nro_solben, monto, '-' FROM ledger_x
  UNION ALL SELECT 3, 2, factura_id, codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, '-', nro_solben, monto, '-' FROM ledger_x
  UNION ALL SELECT 3, 3, factura_id, codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, '-', nro_solben, 0, tipo_impuesto FROM ledger_x
  UNION ALL SELECT 3, 4, factura_id, codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, '-', '-', monto, tipo_impuesto FROM ledger_x
),
-- Eligible candidates of every step, with the message text of a hit.
step_cand AS (
  SELECT p.pass, r.rule, c.factura_id, c.codigo_iafa, c.ruc_proveedor, c.codigo_afiliado, c.fch_atencion,
         CASE WHEN r.rule = 1 THEN c.nro_factu ELSE '-' END AS s_factu,
         c.nro_solben AS s_solben,
         CASE WHEN r.rule = 3 THEN 0 ELSE c.monto END AS s_monto,
         CASE WHEN r.rule = 3 THEN c.tipo_impuesto ELSE '-' END AS s_tipo,
         'Duplicidad Caso ' || r.rule || ': Misma IAFAS ' || c.codigo_iafa || ', IPRESS ' || c.ruc_proveedor || ', '
         || CASE WHEN r.rule = 1 THEN 'Nro. factura ' || c.nro_factu || ', ' ELSE '' END
         || 'paciente ' || c.codigo_afiliado || ', fecha de atención ' || CAST(c.fch_atencion AS VARCHAR) || ', '
         || CASE WHEN r.rule = 3 THEN 'Nro. orden ' || c.nro_solben || ', mismo tipo de impuesto ' || c.tipo_impuesto || ', '
                 ELSE 'Nro. orden ' || c.nro_solben || ', importe ' || CAST(c.monto AS VARCHAR) || '. ' END
         || 'Registrado en ' || CASE WHEN p.pass = 3 THEN 'ledger' ELSE 'core' END || ', clínica ' || c.ruc_proveedor AS message
  FROM cand c, (VALUES (1), (2), (3)) p(pass), (VALUES (1), (2), (3)) r(rule)
  WHERE c.id_estado IN (9, 10, 13, 15, 16, 17, 18)
  UNION ALL
  SELECT p.pass, 4, c.factura_id, c.codigo_iafa, c.ruc_proveedor, c.codigo_afiliado, c.fch_atencion,
         '-', '-', c.monto, c.tipo_impuesto,
         'Duplicidad Caso 4: Misma IAFAS ' || c.codigo_iafa || ', IPRESS ' || c.ruc_proveedor || ', '
         || 'paciente ' || c.codigo_afiliado || ', fecha de atención ' || CAST(c.fch_atencion AS VARCHAR) || ', '
         || 'importe ' || CAST(c.monto AS VARCHAR) || ', mismo tipo de impuesto ' || c.tipo_impuesto || ', '
         || 'Registrado en ' || CASE WHEN p.pass = 3 THEN 'ledger' ELSE 'core' END || ', clínica ' || c.ruc_proveedor
  FROM cand_na c, (VALUES (1), (2), (3)) p(pass)
  WHERE c.id_estado IN (9, 10, 13, 15, 16, 17, 18)
),
step_groups AS (
  SELECT pass, rule, codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, s_factu, s_solben, s_monto, s_tipo,
         count(factura_id) AS n
  FROM step_hist
  GROUP BY ALL
),
hit_rows AS (
  SELECT c.*, g.n
  FROM step_cand c
  JOIN step_groups g
    ON g.pass = c.pass AND g.rule = c.rule AND g.codigo_iafa = c.codigo_iafa AND g.ruc_proveedor = c.ruc_proveedor
   AND g.codigo_afiliado = c.codigo_afiliado AND g.fch_atencion = c.fch_atencion AND g.s_factu = c.s_factu
   AND g.s_solben = c.s_solben AND g.s_monto = c.s_monto AND g.s_tipo = c.s_tipo
  WHERE g.n > 1
),
hit_pairs AS (
  SELECT DISTINCT h.factura_id, h.pass, h.rule, s.factura_id AS other
  FROM hit_rows h
  JOIN step_hist s
    ON s.pass = h.pass AND s.rule = h.rule AND s.codigo_iafa = h.codigo_iafa AND s.ruc_proveedor = h.ruc_proveedor
   AND s.codigo_afiliado = h.codigo_afiliado AND s.fch_atencion = h.fch_atencion AND s.s_factu = h.s_factu
   AND s.s_solben = h.s_solben AND s.s_monto = h.s_monto AND s.s_tipo = h.s_tipo
  WHERE s.factura_id IS NOT NULL AND s.factura_id <> h.factura_id
),
all_hits AS (
  SELECT h.factura_id, CAST(h.pass AS INTEGER) AS pass, CAST(h.rule AS INTEGER) AS rule, h.message, h.n,
         coalesce(cp.counterparts, CAST([] AS BIGINT[])) AS counterparts
  FROM (SELECT factura_id, pass, rule, max(message) AS message, max(n) AS n FROM hit_rows GROUP BY ALL) h
  LEFT JOIN (SELECT factura_id, pass, rule, list_sort(list(DISTINCT other)) AS counterparts FROM hit_pairs GROUP BY ALL) cp
    ON cp.factura_id = h.factura_id AND cp.pass = h.pass AND cp.rule = h.rule
),
winners AS (
  SELECT w.factura_id, w.pass, w.rule, w.message,
         CASE WHEN w.pass IN (1, 2) THEN 1 ELSE 0 END AS flag_core,
         CASE WHEN w.pass = 3 THEN 1 ELSE 0 END AS flag_ledger,
         coalesce(cp.counterparts, CAST([] AS BIGINT[])) AS counterparts
  FROM (SELECT factura_id, arg_max(pass, pass * 10 + rule) AS pass, arg_max(rule, pass * 10 + rule) AS rule,
               arg_max(message, pass * 10 + rule) AS message
        FROM all_hits GROUP BY factura_id) w
  LEFT JOIN (SELECT factura_id, list_sort(list(DISTINCT other)) AS counterparts FROM hit_pairs GROUP BY factura_id) cp
    ON cp.factura_id = w.factura_id
)
,
-- Validation table after each transition of one run.
st_in_process AS (
  SELECT id, factura_id, observacion, estado_validacion_factura_id, tipo_validacion_factura_id, flag_core, flag_ledger,
         CASE WHEN factura_id IN (SELECT factura_id FROM req) AND estado_validacion_factura_id = 1
                   AND tipo_validacion_factura_id = 1 AND spark_process = false
              THEN true ELSE spark_process END AS spark_process
  FROM factura_validaciones
),
st_duplicate AS (
  SELECT v.id, v.factura_id,
         CASE WHEN w.factura_id IS NOT NULL THEN w.message ELSE v.observacion END AS observacion,
         CASE WHEN w.factura_id IS NOT NULL THEN 2 ELSE v.estado_validacion_factura_id END AS estado_validacion_factura_id,
         CASE WHEN w.factura_id IS NOT NULL THEN 3 ELSE v.tipo_validacion_factura_id END AS tipo_validacion_factura_id,
         CASE WHEN w.factura_id IS NOT NULL THEN w.flag_core ELSE v.flag_core END AS flag_core,
         CASE WHEN w.factura_id IS NOT NULL THEN w.flag_ledger ELSE v.flag_ledger END AS flag_ledger,
         v.spark_process
  FROM st_in_process v LEFT JOIN winners w ON w.factura_id = v.factura_id
),
st_unique AS (
  SELECT id, factura_id,
         CASE WHEN u THEN 'Factura unica' ELSE observacion END AS observacion,
         CAST(CASE WHEN u THEN 2 ELSE estado_validacion_factura_id END AS INTEGER) AS estado_validacion_factura_id,
         CAST(CASE WHEN u THEN 2 ELSE tipo_validacion_factura_id END AS INTEGER) AS tipo_validacion_factura_id,
         CAST(CASE WHEN u THEN 0 ELSE flag_core END AS INTEGER) AS flag_core,
         CAST(CASE WHEN u THEN 0 ELSE flag_ledger END AS INTEGER) AS flag_ledger,
         spark_process
  FROM (SELECT *, factura_id IN (SELECT factura_id FROM req) AND estado_validacion_factura_id = 1
                  AND tipo_validacion_factura_id = 1 AS u
        FROM st_duplicate)
),
links_found AS (
  SELECT DISTINCT hp.other AS factura_id, fv.min_id AS factura_validacion_id
  FROM hit_pairs hp
  JOIN (SELECT factura_id, min(id) AS min_id FROM factura_validaciones GROUP BY factura_id) fv
    ON fv.factura_id = hp.factura_id
),
links_new AS (
  SELECT * FROM links_found l
  WHERE NOT EXISTS (SELECT 1 FROM factura_validacion_duplicados d
                    WHERE d.factura_id = l.factura_id AND d.factura_validacion_id = l.factura_validacion_id)
),
reset_ids AS (
  SELECT DISTINCT factura_id FROM solicitudes_validacion WHERE operation = 'reset'
),
st_reset AS (
  SELECT id, factura_id,
         CASE WHEN r THEN '' ELSE observacion END AS observacion,
         CAST(CASE WHEN r THEN 1 ELSE estado_validacion_factura_id END AS INTEGER) AS estado_validacion_factura_id,
         CAST(CASE WHEN r THEN 1 ELSE tipo_validacion_factura_id END AS INTEGER) AS tipo_validacion_factura_id,
         CAST(CASE WHEN r THEN 0 ELSE flag_core END AS INTEGER) AS flag_core,
         CAST(CASE WHEN r THEN 0 ELSE flag_ledger END AS INTEGER) AS flag_ledger,
         CASE WHEN r THEN false ELSE spark_process END AS spark_process
  FROM (SELECT *, factura_id IN (SELECT factura_id FROM reset_ids) AS r FROM factura_validaciones)
)
