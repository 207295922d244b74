, services AS (
  SELECT DISTINCT factura_id, created_at, codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, nro_solben, monto
  FROM lines WHERE id_estado IN (9, 10, 13, 15, 16, 17, 18) AND created_at IS NOT NULL
)
SELECT a.factura_id, arg_min(b.factura_id, (b.created_at, b.factura_id)) AS first_id, count(DISTINCT b.factura_id) AS repeats
FROM services a
JOIN services b USING (codigo_iafa, ruc_proveedor, codigo_afiliado, fch_atencion, nro_solben, monto)
WHERE (b.created_at, b.factura_id) < (a.created_at, a.factura_id)
GROUP BY a.factura_id
