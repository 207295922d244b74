-- recursive: yes
,
link_edges AS (
  SELECT DISTINCT v.factura_id AS a, d.factura_id AS b
  FROM factura_validacion_duplicados d JOIN factura_validaciones v ON v.id = d.factura_validacion_id
  WHERE v.factura_id <> d.factura_id
),
both_ways AS (SELECT a, b FROM link_edges UNION SELECT b, a FROM link_edges),
reach(node, other) AS (
  SELECT a, a FROM both_ways
  UNION
  SELECT r.node, e.b FROM reach r JOIN both_ways e ON e.a = r.other
),
labels AS (SELECT node AS factura_id, min(other) AS component FROM reach GROUP BY node)
SELECT factura_id, component, count(*) OVER (PARTITION BY component) AS size FROM labels
