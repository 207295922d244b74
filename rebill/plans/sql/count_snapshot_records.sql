SELECT 'core' AS source, count(*) AS records FROM core_x HAVING count(*) > 0
UNION ALL
SELECT 'ledger', count(*) FROM ledger_x HAVING count(*) > 0
