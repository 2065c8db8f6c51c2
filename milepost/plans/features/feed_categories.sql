-- One row per distinct feed message and categorical feature.
SELECT DISTINCT message_id, feature, coalesce(value, 'unknown') AS category
FROM accident_feed UNPIVOT INCLUDE NULLS (value FOR feature IN (
    source, timezone, airport_code, wind_direction, weather_condition, sunrise_sunset,
    civil_twilight, nautical_twilight, astronomical_twilight, state
))
