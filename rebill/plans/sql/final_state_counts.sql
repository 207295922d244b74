SELECT estado_validacion_factura_id, tipo_validacion_factura_id, count(*) AS rows,
       count(*) FILTER (WHERE spark_process) AS in_process
FROM st_unique
GROUP BY ALL
