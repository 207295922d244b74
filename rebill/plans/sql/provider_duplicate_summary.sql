SELECT p.ruc_proveedor, count(*) AS duplicate_invoices, CAST(sum(f.monto) AS DECIMAL(28, 2)) AS amount
FROM (SELECT DISTINCT fp.factura_id, fp.ruc_proveedor
      FROM factura_proveedor fp
      WHERE fp.ruc_proveedor IS NOT NULL AND fp.factura_id IN (SELECT factura_id FROM winners)) p
LEFT JOIN factura f ON f.id = p.factura_id
GROUP BY p.ruc_proveedor
