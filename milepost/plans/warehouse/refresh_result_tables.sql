SELECT 'if_absent' AS policy, severity, count(*) AS accident_count, 1 AS written_by_run
FROM accident_export
GROUP BY severity
UNION ALL
SELECT 'replace', severity, count(*), 2 FROM accidents GROUP BY severity
