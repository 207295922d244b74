-- requested: SELECT DISTINCT factura_id FROM factura_validaciones WHERE estado_validacion_factura_id = 2 AND tipo_validacion_factura_id IN (2, 3)
SELECT v.id, v.factura_id, v.tipo_validacion_factura_id AS stored_type, w.pass, w.rule, w.message
FROM factura_validaciones v LEFT JOIN winners w ON w.factura_id = v.factura_id
WHERE v.estado_validacion_factura_id = 2
  AND ((v.tipo_validacion_factura_id = 2 AND w.factura_id IS NOT NULL)
    OR (v.tipo_validacion_factura_id = 3 AND w.factura_id IS NULL))
