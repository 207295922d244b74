,
patient_lines AS (
  SELECT codigo_afiliado, count(*) AS lines, count(DISTINCT factura_id) AS invoices,
         count(DISTINCT codigo_iafa) AS payers
  FROM liqtempo WHERE codigo_afiliado IS NOT NULL GROUP BY codigo_afiliado
),
patient_providers AS (
  SELECT l.codigo_afiliado, count(DISTINCT p.ruc_proveedor) AS providers
  FROM (SELECT DISTINCT codigo_afiliado, factura_id FROM liqtempo WHERE codigo_afiliado IS NOT NULL) l
  JOIN (SELECT DISTINCT factura_id, ruc_proveedor FROM factura_proveedor WHERE ruc_proveedor IS NOT NULL) p
    ON p.factura_id = l.factura_id
  GROUP BY l.codigo_afiliado
)
SELECT l.codigo_afiliado, l.lines, l.invoices, l.payers, coalesce(p.providers, 0) AS providers,
       CAST(l.lines AS DOUBLE) / (SELECT count(*) FROM liqtempo) AS share
FROM patient_lines l LEFT JOIN patient_providers p ON p.codigo_afiliado = l.codigo_afiliado
WHERE l.lines >= 0.01 * (SELECT count(*) FROM liqtempo)
