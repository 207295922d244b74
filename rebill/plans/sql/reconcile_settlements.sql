, settled AS (SELECT * FROM liquidacion WHERE frecuencia = 0 AND core_factura_id IS NOT NULL),
ids AS (SELECT id FROM factura WHERE id_estado IN (16, 17) UNION SELECT core_factura_id FROM settled),
counted AS (
  SELECT i.id AS factura_id, f.monto AS billed, count(s.core_factura_id) AS settlements,
         count(s.core_factura_id) FILTER (s.tot_clini IS NULL OR f.monto IS NULL OR s.tot_clini <> f.monto) AS deviating,
         coalesce(f.id_estado IN (16, 17), false) AS sent
  FROM ids i LEFT JOIN factura f ON f.id = i.id LEFT JOIN settled s ON s.core_factura_id = i.id
  GROUP BY i.id, f.monto, f.id_estado
)
SELECT factura_id, billed, settlements, deviating,
       CASE WHEN NOT sent THEN 'not_sent' WHEN settlements = 0 THEN 'unsettled'
            WHEN deviating > 0 THEN 'amount_differs' ELSE 'settled' END AS status
FROM counted
