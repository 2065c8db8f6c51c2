-- The raw records with clean text, the first line of their id, and a verdict on their coordinates.
WITH fields AS (
    SELECT line_no, column_name, CASE WHEN NOT is_marker THEN nullif(stripped, '') END AS value
    FROM {raw_values}
)
SELECT
    *,
    min(line_no) OVER (PARTITION BY id) AS first_line_no,
    coalesce(
        regexp_full_match(start_lat, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND regexp_full_match(start_lng, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND abs(try_cast(start_lat AS DOUBLE)) <= 90
        AND abs(try_cast(start_lng AS DOUBLE)) <= 180,
        false
    ) AS is_on_map
FROM fields PIVOT (any_value(value) FOR column_name IN (
    'id', 'source', 'severity', 'start_time', 'end_time', 'start_lat', 'start_lng', 'end_lat',
    'end_lng', 'distance_mi', 'description', 'street', 'city', 'county', 'state', 'zipcode',
    'country', 'timezone', 'airport_code', 'weather_timestamp', 'temperature_f', 'wind_chill_f',
    'humidity_pct', 'pressure_in', 'visibility_mi', 'wind_direction', 'wind_speed_mph',
    'precipitation_in', 'weather_condition', 'amenity', 'bump', 'crossing', 'give_way', 'junction',
    'no_exit', 'railway', 'roundabout', 'station', 'stop', 'traffic_calming', 'traffic_signal',
    'turning_loop', 'sunrise_sunset', 'civil_twilight', 'nautical_twilight', 'astronomical_twilight'
) GROUP BY line_no)
