SELECT
    weekday::INTEGER AS weekday,
    hour::INTEGER AS hour,
    count(id) AS accident_count,
    (20000 * count(id) FILTER (severity >= 3) + count(id)) // nullif(2 * count(id), 0) / 100
        AS high_severity_pct
FROM (SELECT range // 24 + 1 AS weekday, range % 24 AS hour FROM range(168)) AS week
LEFT JOIN accidents ON isodow(start_time) = weekday AND hour(start_time) = hour
GROUP BY week.weekday, week.hour
