SELECT
    id,
    source,
    severity,
    first(id) OVER accident AS first_id,
    first(source) OVER accident AS first_source,
    first(severity) OVER accident AS first_severity,
    count(*) OVER (PARTITION BY start_time, start_lat, start_lng) AS report_count
FROM accidents
WHERE abs(start_lat) <= 90 AND abs(start_lng) <= 180 AND (start_lat <> 0 OR start_lng <> 0)
WINDOW accident AS (PARTITION BY start_time, start_lat, start_lng ORDER BY id)
QUALIFY id <> first_id
