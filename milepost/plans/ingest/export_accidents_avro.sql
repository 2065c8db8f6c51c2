-- Holds for clock values that Moscow neither skipped nor repeated, as for all since 2015.
SELECT * REPLACE (
    epoch_ms(date_trunc('millisecond', start_time) AT TIME ZONE 'Europe/Moscow') AS start_time,
    epoch_ms(date_trunc('millisecond', end_time) AT TIME ZONE 'Europe/Moscow') AS end_time,
    epoch_ms(date_trunc('millisecond', weather_timestamp) AT TIME ZONE 'Europe/Moscow')
        AS weather_timestamp
)
FROM accidents
