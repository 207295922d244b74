,
forms AS (
  SELECT 'core' AS source, tipo_impuesto_id AS form FROM liqtempo WHERE tipo_impuesto_id IS NOT NULL
  UNION ALL
  SELECT 'ledger', tipo_impuesto FROM liquidacion WHERE tipo_impuesto IS NOT NULL
),
counted AS (
  SELECT source, CASE WHEN ltrim(trim(form), '0') = '' THEN '0' ELSE ltrim(trim(form), '0') END AS code, form,
         count(*) AS rows
  FROM forms GROUP BY ALL
)
SELECT source, code, form, rows FROM counted
WHERE (source, code) IN (SELECT source, code FROM counted GROUP BY source, code HAVING count(*) > 1)
