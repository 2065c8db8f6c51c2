SELECT
    coalesce(1 + list_sum([(wind_speed_mph >= x)::INTEGER FOR x IN [5, 15, 25, 35]]), 0)::INTEGER
        AS wind_bin,
    coalesce(1 + list_sum([(visibility_mi >= x)::INTEGER FOR x IN [1, 3, 7, 10]]), 0)::INTEGER
        AS visibility_bin,
    count(*) AS accident_count,
    (20000 * count(*) FILTER (severity >= 3) + count(*)) // (2 * count(*)) / 100
        AS high_severity_pct
FROM accidents
GROUP BY wind_bin, visibility_bin
