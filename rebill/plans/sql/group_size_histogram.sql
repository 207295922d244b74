SELECT n, count(*) AS groups, n * count(*) AS rows
FROM (
  SELECT count(*) AS n
  FROM live_line
  WHERE factura_id IS NOT NULL AND codigo_iafa IS NOT NULL AND ruc_proveedor IS NOT NULL AND codigo_afiliado IS NOT NULL
    AND fch_atencion IS NOT NULL AND nro_solben IS NOT NULL AND monto IS NOT NULL
  GROUP BY codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, nro_solben, monto
)
GROUP BY n
