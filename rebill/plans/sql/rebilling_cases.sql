-- requested: SELECT DISTINCT factura_id FROM factura_validaciones WHERE estado_validacion_factura_id = 1 AND tipo_validacion_factura_id = 1
-- recursive: yes
,
both_ways AS (SELECT factura_id AS a, other AS b FROM hit_pairs UNION SELECT other, factura_id FROM hit_pairs),
reach(node, other) AS (
  SELECT a, a FROM both_ways
  UNION
  SELECT r.node, e.b FROM reach r JOIN both_ways e ON e.a = r.other
),
members AS (SELECT node AS factura_id, min(other) AS case_id FROM reach GROUP BY node),
known AS (
  SELECT m.case_id, m.factura_id, coalesce(f.monto, 0) AS monto,
         m.factura_id IN (SELECT factura_id FROM req) AS pending,
         row_number() OVER (PARTITION BY m.case_id ORDER BY f.created_at NULLS LAST, m.factura_id) AS place
  FROM members m LEFT JOIN factura f ON f.id = m.factura_id
)
SELECT case_id, count(*) AS invoices, count(*) FILTER (WHERE pending) AS pending,
       min(factura_id) FILTER (WHERE place = 1) AS first_invoice,
       CAST(sum(monto) AS DECIMAL(28,2)) AS amount,
       CAST(coalesce(sum(monto) FILTER (WHERE place > 1), 0) AS DECIMAL(28,2)) AS excess_amount
FROM known GROUP BY case_id
