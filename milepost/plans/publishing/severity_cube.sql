SELECT
    [
        'state,start_year,weather_condition', 'state,start_year', 'state,weather_condition',
        'state', 'start_year,weather_condition', 'start_year', 'weather_condition', 'all'
    ][grouping(state, start_year, weather_condition) + 1] AS grouped_by,
    state,
    start_year,
    weather_condition,
    count(*) AS accident_count,
    (20000 * count(*) FILTER (severity >= 3) + count(*)) // (2 * count(*)) / 100
        AS high_severity_pct
FROM (SELECT *, year(start_time)::INTEGER AS start_year FROM accidents)
GROUP BY CUBE (state, start_year, weather_condition)
HAVING accident_count > 0
