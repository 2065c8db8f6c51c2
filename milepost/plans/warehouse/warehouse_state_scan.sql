SELECT
    state,
    county,
    severity,
    count(*) AS accident_count,
    min(start_time) AS first_start,
    max(start_time) AS last_start
FROM accidents
WHERE state = (
    SELECT state FROM accidents WHERE state <> '' GROUP BY state ORDER BY -count(*), state LIMIT 1
)
GROUP BY state, county, severity
