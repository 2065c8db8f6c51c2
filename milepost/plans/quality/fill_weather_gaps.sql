WITH entries AS (
    SELECT id, airport_code, start_time, weather_timestamp, measure, value
    FROM accidents UNPIVOT INCLUDE NULLS (
        value FOR measure IN (
            temperature_f, wind_chill_f, humidity_pct, pressure_in,
            visibility_mi, wind_speed_mph, precipitation_in
        )
    )
    WHERE airport_code <> ''
)
SELECT
    gap.id,
    gap.measure,
    reading.value,
    (epoch_us(gap.start_time) - epoch_us(reading.weather_timestamp)) / 60000000 AS age_minutes
FROM entries gap
JOIN entries reading USING (airport_code, measure)
WHERE (gap.value IS NULL OR isnan(gap.value))
    AND NOT isnan(reading.value)
    AND reading.weather_timestamp BETWEEN gap.start_time - INTERVAL 3 HOUR AND gap.start_time
QUALIFY row_number() OVER (
    PARTITION BY gap.id, gap.measure ORDER BY reading.weather_timestamp DESC, reading.value DESC
) = 1
