SELECT id, factura_id, updated_at
FROM factura_validaciones
WHERE estado_validacion_factura_id = 1 AND tipo_validacion_factura_id = 1 AND spark_process
