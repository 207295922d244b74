SELECT ruc_proveedor, nro_factura_std AS nro_factu, count(DISTINCT factura_id) AS invoices,
       list_sort(list(DISTINCT factura_id)) AS factura_ids
FROM factura_proveedor
WHERE ruc_proveedor IS NOT NULL AND nro_factura_std IS NOT NULL
GROUP BY ruc_proveedor, nro_factura_std
HAVING count(DISTINCT factura_id) > 1
