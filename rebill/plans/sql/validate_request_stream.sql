,
-- The state after the queue has a closed form per invoice: its last reset
-- applies, then a validate if one follows it (within one request a validate
-- follows a reset).  Hits do not depend on state, so the winners of all
-- validated invoices serve every request.
queue_ops AS (
  SELECT factura_id,
         max(CASE WHEN operation = 'reset' THEN request_id END) AS last_reset,
         max(CASE WHEN operation = 'validate' THEN request_id END) AS last_validate
  FROM solicitudes_validacion
  GROUP BY factura_id
),
after_reset AS (
  SELECT v.id, v.factura_id,
         CASE WHEN o.last_reset IS NOT NULL THEN '' ELSE v.observacion END AS observacion,
         CASE WHEN o.last_reset IS NOT NULL THEN 1 ELSE v.estado_validacion_factura_id END AS estado_validacion_factura_id,
         CASE WHEN o.last_reset IS NOT NULL THEN 1 ELSE v.tipo_validacion_factura_id END AS tipo_validacion_factura_id,
         CASE WHEN o.last_reset IS NOT NULL THEN 0 ELSE v.flag_core END AS flag_core,
         CASE WHEN o.last_reset IS NOT NULL THEN 0 ELSE v.flag_ledger END AS flag_ledger,
         CASE WHEN o.last_reset IS NOT NULL THEN false ELSE v.spark_process END AS spark_process,
         o.last_validate IS NOT NULL AND (o.last_reset IS NULL OR o.last_validate >= o.last_reset) AS validate
  FROM factura_validaciones v LEFT JOIN queue_ops o ON o.factura_id = v.factura_id
),
after_validate AS (
  SELECT a.*, w.factura_id IS NOT NULL AS hit, w.message, w.flag_core AS w_core, w.flag_ledger AS w_ledger,
         a.estado_validacion_factura_id = 1 AND a.tipo_validacion_factura_id = 1 AS pending
  FROM after_reset a LEFT JOIN winners w ON w.factura_id = a.factura_id AND a.validate
)
SELECT id, factura_id,
       CASE WHEN hit THEN message WHEN validate AND pending THEN 'Factura unica' ELSE observacion END AS observacion,
       CAST(CASE WHEN hit THEN 2 WHEN validate AND pending THEN 2 ELSE estado_validacion_factura_id END AS INTEGER) AS estado_validacion_factura_id,
       CAST(CASE WHEN hit THEN 3 WHEN validate AND pending THEN 2 ELSE tipo_validacion_factura_id END AS INTEGER) AS tipo_validacion_factura_id,
       CAST(CASE WHEN hit THEN w_core WHEN validate AND pending THEN 0 ELSE flag_core END AS INTEGER) AS flag_core,
       CAST(CASE WHEN hit THEN w_ledger WHEN validate AND pending THEN 0 ELSE flag_ledger END AS INTEGER) AS flag_ledger,
       CASE WHEN validate AND pending AND spark_process = false THEN true ELSE spark_process END AS spark_process
FROM after_validate
