SELECT 'core' AS source, snapshot_year, count(*) AS records FROM core_x GROUP BY snapshot_year
UNION ALL
SELECT 'ledger', snapshot_year, count(*) FROM ledger_x WHERE snapshot_year IN (2021, 2024) GROUP BY snapshot_year
