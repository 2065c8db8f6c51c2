SELECT
    id,
    coalesce(COLUMNS([
        'source', 'timezone', 'airport_code', 'wind_direction', 'weather_condition',
        'sunrise_sunset', 'civil_twilight', 'nautical_twilight', 'astronomical_twilight', 'state'
    ]), 'unknown') AS '\0',
    coalesce(list_filter([COLUMNS([
        'distance_mi', 'temperature_f', 'wind_chill_f', 'humidity_pct', 'pressure_in',
        'visibility_mi', 'wind_speed_mph', 'precipitation_in'
    ])], lambda x: NOT isnan(x))[1], 0) AS '\0',
    coalesce(COLUMNS([
        'amenity', 'bump', 'crossing', 'give_way', 'junction', 'no_exit', 'railway', 'roundabout',
        'station', 'stop', 'traffic_calming', 'traffic_signal', 'turning_loop'
    ]), false)::DOUBLE AS '\0',
    severity,
    (severity - 1)::DOUBLE AS label,
    start_time,
    start_lat,
    start_lng
FROM accidents
WHERE severity BETWEEN 1 AND 4
    AND start_time IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL
