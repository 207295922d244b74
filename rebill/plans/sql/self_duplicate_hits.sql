SELECT w.factura_id, w.pass, w.rule, count(*) AS hits
FROM winners w JOIN all_hits a ON a.factura_id = w.factura_id
WHERE len(w.counterparts) = 0
GROUP BY w.factura_id, w.pass, w.rule
