, billed AS (
  SELECT DISTINCT factura_id, codigo_iafa, ruc_proveedor, codigo_afiliado, monto, fch_atencion
  FROM lines_na WHERE id_estado IN (9, 10, 13, 15, 16, 17, 18)
)
SELECT a.factura_id, b.factura_id AS other_id, CAST(min(abs(a.fch_atencion - b.fch_atencion)) AS INTEGER) AS days
FROM billed a
JOIN billed b ON a.codigo_iafa = b.codigo_iafa AND a.ruc_proveedor = b.ruc_proveedor
             AND a.codigo_afiliado = b.codigo_afiliado AND a.monto = b.monto AND a.factura_id < b.factura_id
WHERE a.fch_atencion IS NOT NULL AND b.fch_atencion IS NOT NULL
GROUP BY ALL
HAVING min(abs(a.fch_atencion - b.fch_atencion)) BETWEEN 1 AND 7
