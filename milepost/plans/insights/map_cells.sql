SELECT
    floor(start_lat * 64)::INTEGER AS cell_y,
    floor(start_lng * 64)::INTEGER AS cell_x,
    count(*) AS accident_count,
    count(*) FILTER (severity >= 3) AS high_count,
    (20000 * count(*) FILTER (severity >= 3) + count(*)) // (2 * count(*)) / 100
        AS high_severity_pct
FROM accidents
WHERE abs(start_lat) <= 90 AND abs(start_lng) <= 180
GROUP BY ALL
