WITH valid AS MATERIALIZED (
    SELECT * EXCLUDE (line_no)
    FROM {clean_raw_accidents}
    WHERE id IS NOT NULL AND source IS NOT NULL AND start_time IS NOT NULL
        AND regexp_full_match(severity, '\+?0*[1-4]')
        AND coalesce(length(state), 0) <= 2 AND coalesce(length(country), 0) <= 2
        AND list_bool_and([
            regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(try_cast(x AS DOUBLE)), false)
            FOR x IN [
                start_lat, start_lng, end_lat, end_lng, distance_mi, temperature_f, wind_chill_f,
                humidity_pct, pressure_in, visibility_mi, wind_speed_mph, precipitation_in
            ] IF x IS NOT NULL
        ] || [
            regexp_full_match(x, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?')
            AND x NOT LIKE '0000%' AND try_cast(x[:26] AS TIMESTAMP) IS NOT NULL
            FOR x IN [start_time, end_time, weather_timestamp] IF x IS NOT NULL
        ])
),
accidents AS (
    SELECT * REPLACE (
        severity::INTEGER AS severity,
        start_time[:26]::TIMESTAMP AS start_time,
        end_time[:26]::TIMESTAMP AS end_time,
        start_lat::DOUBLE AS start_lat,
        start_lng::DOUBLE AS start_lng,
        end_lat::DOUBLE AS end_lat,
        end_lng::DOUBLE AS end_lng,
        distance_mi::DOUBLE AS distance_mi,
        weather_timestamp[:26]::TIMESTAMP AS weather_timestamp,
        temperature_f::DOUBLE AS temperature_f,
        wind_chill_f::DOUBLE AS wind_chill_f,
        humidity_pct::DOUBLE AS humidity_pct,
        pressure_in::DOUBLE AS pressure_in,
        visibility_mi::DOUBLE AS visibility_mi,
        wind_speed_mph::DOUBLE AS wind_speed_mph,
        precipitation_in::DOUBLE AS precipitation_in
    )
    FROM valid
)
SELECT * FROM {export_accidents_avro}
