SELECT w.pass, w.rule, count(*) AS invoices, CAST(sum(f.monto) AS DECIMAL(28, 2)) AS amount
FROM winners w LEFT JOIN factura f ON f.id = w.factura_id
GROUP BY w.pass, w.rule
