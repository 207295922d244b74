-- requested: SELECT DISTINCT factura_id FROM factura_validaciones WHERE estado_validacion_factura_id = 1 AND tipo_validacion_factura_id = 1
SELECT * FROM st_unique
