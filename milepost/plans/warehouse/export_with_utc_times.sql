SELECT * REPLACE (
    epoch_ms(if(start_time BETWEEN -62135596800000 AND 253402300799999,
        start_time, NULL)) AS start_time,
    epoch_ms(if(end_time BETWEEN -62135596800000 AND 253402300799999,
        end_time, NULL)) AS end_time,
    epoch_ms(if(weather_timestamp BETWEEN -62135596800000 AND 253402300799999,
        weather_timestamp, NULL)) AS weather_timestamp
)
FROM accident_export
