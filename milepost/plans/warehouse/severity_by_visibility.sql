SELECT
    CASE
        WHEN visibility_mi < 1 THEN '1: 0-1 mi (Near Zero)'
        WHEN visibility_mi < 3 THEN '2: 1-3 mi (Low)'
        WHEN visibility_mi < 7 THEN '3: 3-7 mi (Moderate)'
        WHEN visibility_mi < 10 THEN '4: 7-10 mi (Good)'
        ELSE '5: 10+ mi (Clear)'
    END AS bucket,
    count(*) AS accident_count,
    (20000 * count(*) FILTER (severity >= 3) + count(*)) // (2 * count(*)) / 100
        AS high_severity_pct
FROM accidents
WHERE visibility_mi IS NOT NULL
GROUP BY bucket
ORDER BY bucket
