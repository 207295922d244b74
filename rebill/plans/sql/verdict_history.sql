-- recursive: yes
, queue AS (SELECT * FROM solicitudes_validacion WHERE operation IN ('validate', 'reset')),
events AS (
  SELECT q.factura_id, q.request_id, bool_or(q.operation = 'validate') AS validated, bool_or(q.operation = 'reset') AS reset,
         row_number() OVER (PARTITION BY q.factura_id ORDER BY q.request_id) AS place
  FROM queue q GROUP BY q.factura_id, q.request_id
),
replay AS (
  SELECT v.id, v.factura_id, CAST(0 AS BIGINT) AS place, CAST(NULL AS BIGINT) AS request_id,
         CAST(v.estado_validacion_factura_id AS INTEGER) AS e, CAST(v.tipo_validacion_factura_id AS INTEGER) AS k, true AS begins
  FROM factura_validaciones v WHERE v.factura_id IN (SELECT factura_id FROM queue)
  UNION ALL
  SELECT id, factura_id, place, request_id, new_e, new_k, new_e <> e OR new_k <> k
  FROM (
    SELECT r.id, r.factura_id, x.place, x.request_id, r.e, r.k,
           CASE WHEN x.reset THEN 1 WHEN w.factura_id IS NOT NULL THEN 2 WHEN r.e = 1 AND r.k = 1 THEN 2 ELSE r.e END AS new_e,
           CASE WHEN x.reset THEN 1 WHEN w.factura_id IS NOT NULL THEN 3 WHEN r.e = 1 AND r.k = 1 THEN 2 ELSE r.k END AS new_k
    FROM replay r
    JOIN events x ON x.factura_id = r.factura_id AND x.place = r.place + 1
    LEFT JOIN winners w ON w.factura_id = x.factura_id
  )
),
times AS (SELECT request_id, min(requested_at) AS began FROM queue GROUP BY request_id),
periods AS (
  SELECT r.*, t.began, row_number() OVER w AS period, lead(r.request_id) OVER w AS to_request, lead(t.began) OVER w AS to_time
  FROM replay r LEFT JOIN times t ON t.request_id = r.request_id
  WHERE r.begins WINDOW w AS (PARTITION BY r.id ORDER BY r.place)
)
SELECT id, factura_id, CAST(period AS INTEGER) AS period, e AS estado_validacion_factura_id, k AS tipo_validacion_factura_id,
       request_id AS from_request, to_request, began AS from_time, to_time
FROM periods
