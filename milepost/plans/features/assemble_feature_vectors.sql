WITH frame AS {prepare_model_frame},
categories AS (SELECT id, feature, category FROM frame UNPIVOT (category FOR feature IN (
    source, timezone, airport_code, wind_direction, weather_condition, sunrise_sunset,
    civil_twilight, nautical_twilight, astronomical_twilight, state
))),
indexed AS (
    SELECT id, list(category_index::DOUBLE ORDER BY list_position([
        'source', 'timezone', 'airport_code', 'wind_direction', 'weather_condition',
        'sunrise_sunset', 'civil_twilight', 'nautical_twilight', 'astronomical_twilight', 'state'
    ], feature)) AS indices
    FROM categories JOIN {category_index} USING (feature, category)
    GROUP BY id
)
SELECT id, label, indices || [
    year_num, month_sin, month_cos, day_sin, day_cos, hour_sin, hour_cos, ecef_x, ecef_y, ecef_z,
    distance_mi, temperature_f, wind_chill_f, humidity_pct, pressure_in, visibility_mi,
    wind_speed_mph, precipitation_in,
    amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop,
    traffic_calming, traffic_signal, turning_loop
] AS features
FROM frame
JOIN indexed USING (id)
JOIN {cyclical_time_features} USING (id)
JOIN {ecef_features} USING (id)
WHERE isfinite(start_lat) AND isfinite(start_lng)
