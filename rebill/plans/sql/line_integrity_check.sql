SELECT * FROM (VALUES
  ('line_without_invoice', (SELECT count(*) FROM liqtempo l WHERE NOT EXISTS (SELECT 1 FROM factura f WHERE f.id = l.factura_id))),
  ('invoice_without_lines', (SELECT count(*) FROM factura f WHERE NOT EXISTS (SELECT 1 FROM liqtempo l WHERE l.factura_id = f.id))),
  ('invoice_without_provider', (SELECT count(*) FROM factura f WHERE NOT EXISTS (SELECT 1 FROM factura_proveedor p WHERE p.factura_id = f.id))),
  ('invoice_with_several_provider_rows', (SELECT count(*) FROM factura f WHERE (SELECT count(*) FROM factura_proveedor p WHERE p.factura_id = f.id) >= 2)),
  ('line_without_authorisation', (SELECT count(*) FROM liqtempo l WHERE NOT EXISTS (SELECT 1 FROM liqtempo_solben a WHERE a.liqtempo_id = l.id))),
  ('line_with_several_authorisations', (SELECT count(*) FROM liqtempo l WHERE (SELECT count(*) FROM liqtempo_solben a WHERE a.liqtempo_id = l.id) >= 2)),
  ('invoice_without_validation_row', (SELECT count(*) FROM factura f WHERE NOT EXISTS (SELECT 1 FROM factura_validaciones v WHERE v.factura_id = f.id))),
  ('invoice_with_several_validation_rows', (SELECT count(*) FROM factura f WHERE (SELECT count(*) FROM factura_validaciones v WHERE v.factura_id = f.id) >= 2)),
  ('line_with_null_base_key', (SELECT count(*) FROM liqtempo WHERE codigo_iafa IS NULL OR codigo_afiliado IS NULL OR fecha IS NULL)),
  ('ledger_row_without_core_id', (SELECT count(*) FROM liquidacion WHERE core_factura_id IS NULL)),
  ('ledger_row_with_unknown_core_id', (SELECT count(*) FROM liquidacion q WHERE q.core_factura_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM factura f WHERE f.id = q.core_factura_id)))
) t("check", "rows")
