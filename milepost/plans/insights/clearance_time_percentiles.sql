WITH durations AS (
    SELECT state, severity, (epoch_us(end_time) - epoch_us(start_time)) / 60000000 AS minutes
    FROM accidents
    WHERE end_time > start_time
)
SELECT
    state,
    severity,
    count(*) AS accident_count,
    avg(minutes) AS mean_minutes,
    list(minutes ORDER BY minutes)[(50 * count(*) + 99) // 100] AS p50_minutes,
    list(minutes ORDER BY minutes)[(90 * count(*) + 99) // 100] AS p90_minutes,
    list(minutes ORDER BY minutes)[(99 * count(*) + 99) // 100] AS p99_minutes
FROM durations
GROUP BY state, severity
