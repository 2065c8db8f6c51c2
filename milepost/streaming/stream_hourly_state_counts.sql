SELECT
    state,
    date_trunc('hour', start_time) AS hour_start,
    count(*) AS report_count,
    count(*) FILTER (severity >= 3) AS high_count,
    count(*) FILTER (received_at > start_time + INTERVAL 24 HOUR) AS late_count
FROM (SELECT DISTINCT message_id, received_at, state, start_time, severity FROM accident_feed)
WHERE state IS NOT NULL AND start_time IS NOT NULL
GROUP BY ALL
