SELECT CAST(date_trunc('month', f.created_at) AS DATE) AS month, count(*) AS rows,
       count(DISTINCT v.factura_id) AS invoices, count(*) FILTER (WHERE v.spark_process) AS in_process
FROM factura_validaciones v LEFT JOIN factura f ON f.id = v.factura_id
WHERE v.estado_validacion_factura_id = 1 AND v.tipo_validacion_factura_id = 1
GROUP BY ALL
