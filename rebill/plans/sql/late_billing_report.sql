,
first_service AS (
  SELECT factura_id, min(fecha) AS first_service FROM liqtempo WHERE fecha >= DATE '2000-01-01' GROUP BY factura_id
),
late AS (
  SELECT f.id AS factura_id, f.monto, date_diff('day', s.first_service, CAST(f.created_at AS DATE)) AS delay
  FROM factura f JOIN first_service s ON s.factura_id = f.id
  WHERE date_diff('day', s.first_service, CAST(f.created_at AS DATE)) >= 200
)
SELECT p.ruc_proveedor, l.codigo_iafa, count(*) AS late_invoices, CAST(sum(x.monto) AS DECIMAL(28, 2)) AS amount,
       CAST(max(x.delay) AS INTEGER) AS max_delay_days
FROM late x
JOIN (SELECT DISTINCT factura_id, ruc_proveedor FROM factura_proveedor WHERE ruc_proveedor IS NOT NULL) p ON p.factura_id = x.factura_id
JOIN (SELECT DISTINCT factura_id, codigo_iafa FROM liqtempo WHERE codigo_iafa IS NOT NULL) l ON l.factura_id = x.factura_id
GROUP BY p.ruc_proveedor, l.codigo_iafa
