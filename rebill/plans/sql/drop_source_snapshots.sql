SELECT 'core' AS source, snapshot_year, count(*) AS records FROM core_x GROUP BY snapshot_year
