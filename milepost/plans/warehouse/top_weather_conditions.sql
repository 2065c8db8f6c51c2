SELECT
    weather_condition,
    count(*) AS accident_count,
    (20000 * count(*) FILTER (severity >= 3) + count(*)) // (2 * count(*)) / 100
        AS high_severity_pct
FROM accidents
WHERE weather_condition IS NOT NULL
GROUP BY weather_condition
HAVING accident_count > 100
ORDER BY accident_count DESC, weather_condition
LIMIT 15
