SELECT r.factura_id,
       r.factura_id IN (SELECT id FROM factura) AS known,
       r.factura_id IN (SELECT factura_id FROM factura_validaciones) AS has_validation_row
FROM req r
