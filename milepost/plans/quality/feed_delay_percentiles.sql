WITH delays AS (
    SELECT source, (epoch_us(received_at) - epoch_us(start_time)) / 60000000 AS minutes
    FROM accident_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, message_id) = 1
)
SELECT
    source,
    count(*) AS accident_count,
    list(minutes ORDER BY minutes)[(50 * count(*) + 99) // 100] AS p50_minutes,
    list(minutes ORDER BY minutes)[(90 * count(*) + 99) // 100] AS p90_minutes,
    list(minutes ORDER BY minutes)[(99 * count(*) + 99) // 100] AS p99_minutes
FROM delays
WHERE minutes >= 0
GROUP BY source
