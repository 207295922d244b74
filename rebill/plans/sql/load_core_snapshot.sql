SELECT 'core' AS source, snapshot_year, factura_id, codigo_iafa, ruc_proveedor, nro_factu, codigo_afiliado,
       fch_atencion, nro_solben, monto, tipo_impuesto
FROM core_x
