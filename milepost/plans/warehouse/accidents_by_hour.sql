SELECT
    hour(start_time AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Moscow')::INTEGER AS hour,
    count(*) AS accident_count
FROM {export_with_utc_times}
WHERE start_time IS NOT NULL
GROUP BY ALL
