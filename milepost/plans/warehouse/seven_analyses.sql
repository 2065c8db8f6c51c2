-- All analyses of `accidents` in one form, given its counts by hour as `hours`.
WITH results (analysis, sort_key, label, state, accident_count, pct) AS (
    SELECT 'q1', -accident_count, road_feature, NULL::VARCHAR, accident_count, high_severity_pct
    FROM {severity_by_road_feature}
    UNION ALL
    SELECT 'q2', 0, bucket, NULL, accident_count, high_severity_pct FROM {severity_by_wind_speed}
    UNION ALL
    SELECT 'q3', 0, bucket, NULL, accident_count, high_severity_pct FROM {severity_by_visibility}
    UNION ALL
    SELECT 'q4', -accident_count, city, state, accident_count, NULL FROM {top_cities}
    UNION ALL
    SELECT 'q5', hour, hour::VARCHAR, NULL, n, NULL FROM hours
    UNION ALL
    SELECT 'q6', -accident_count, weather_condition, NULL, accident_count, high_severity_pct
    FROM {top_weather_conditions}
    UNION ALL
    SELECT 'q7', severity, severity::VARCHAR, NULL, accident_count, percentage
    FROM {severity_distribution}
)
SELECT
    analysis,
    row_number() OVER (
        PARTITION BY analysis ORDER BY sort_key NULLS FIRST, label, state NULLS FIRST
    )::INTEGER AS position,
    label, state, accident_count, pct
FROM results
