SELECT s.request_id, s.operation, min(s.requested_at) AS first_requested_at,
       count(DISTINCT s.factura_id) AS n_ids,
       count(DISTINCT s.factura_id) FILTER (WHERE s.factura_id IN (SELECT factura_id FROM factura_validaciones)) AS n_with_row,
       CASE WHEN s.operation = 'validate'
            THEN count(DISTINCT s.factura_id) FILTER (WHERE s.factura_id IN (SELECT factura_id FROM winners)) END AS n_hit
FROM solicitudes_validacion s
GROUP BY s.request_id, s.operation
