SELECT CAST(p.pass AS INTEGER) AS pass, CAST(r.rule AS INTEGER) AS rule, count(DISTINCT a.factura_id) AS invoices
FROM (VALUES (1), (2), (3)) p(pass)
CROSS JOIN (VALUES (1), (2), (3), (4)) r(rule)
LEFT JOIN all_hits a ON a.pass = p.pass AND a.rule = r.rule
GROUP BY p.pass, r.rule
