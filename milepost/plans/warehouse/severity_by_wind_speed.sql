SELECT
    CASE
        WHEN wind_speed_mph < 5 THEN '1: 0-5 mph (Calm)'
        WHEN wind_speed_mph < 15 THEN '2: 5-15 mph (Light)'
        WHEN wind_speed_mph < 25 THEN '3: 15-25 mph (Moderate)'
        WHEN wind_speed_mph < 35 THEN '4: 25-35 mph (Strong)'
        ELSE '5: 35+ mph (Very Strong)'
    END AS bucket,
    count(*) AS accident_count,
    (20000 * count(*) FILTER (severity >= 3) + count(*)) // (2 * count(*)) / 100
        AS high_severity_pct
FROM accidents
WHERE wind_speed_mph IS NOT NULL
GROUP BY bucket
ORDER BY bucket
