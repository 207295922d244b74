SELECT * FROM (VALUES
  ('link_to_unknown_validation_row', (SELECT count(*) FROM factura_validacion_duplicados d WHERE NOT EXISTS (SELECT 1 FROM factura_validaciones v WHERE v.id = d.factura_validacion_id))),
  ('link_to_unknown_invoice', (SELECT count(*) FROM factura_validacion_duplicados d WHERE NOT EXISTS (SELECT 1 FROM factura f WHERE f.id = d.factura_id))),
  ('repeated_link_rows', (SELECT count(*) FROM factura_validacion_duplicados) - (SELECT count(*) FROM (SELECT DISTINCT factura_id, factura_validacion_id FROM factura_validacion_duplicados))),
  ('self_link', (SELECT count(*) FROM factura_validacion_duplicados d JOIN factura_validaciones v ON v.id = d.factura_validacion_id WHERE v.factura_id = d.factura_id))
) t("check", "rows")
