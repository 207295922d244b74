SELECT CAST(row_number() OVER (ORDER BY n DESC, codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, nro_solben, monto) AS INTEGER) AS rank,
       codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, nro_solben, monto, n, invoices
FROM (
  SELECT codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, nro_solben, monto, count(*) AS n,
         count(DISTINCT factura_id) AS invoices
  FROM live_line
  WHERE factura_id IS NOT NULL AND codigo_iafa IS NOT NULL AND ruc_proveedor IS NOT NULL AND codigo_afiliado IS NOT NULL
    AND fch_atencion IS NOT NULL AND nro_solben IS NOT NULL AND monto IS NOT NULL
  GROUP BY ALL
)
QUALIFY rank <= 100
