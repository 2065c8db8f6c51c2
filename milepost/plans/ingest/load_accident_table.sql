SELECT
    f[1] AS id,
    f[2] AS source,
    f[3]::INTEGER AS severity,
    f[4][:26]::TIMESTAMP AS start_time,
    f[5][:26]::TIMESTAMP AS end_time,
    f[6]::DOUBLE AS start_lat,
    f[7]::DOUBLE AS start_lng,
    f[8]::DOUBLE AS end_lat,
    f[9]::DOUBLE AS end_lng,
    f[10]::DOUBLE AS distance_mi,
    f[11] AS description,
    f[12] AS street,
    f[13] AS city,
    f[14] AS county,
    f[15] AS state,
    f[16] AS zipcode,
    f[17] AS country,
    f[18] AS timezone,
    f[19] AS airport_code,
    f[20][:26]::TIMESTAMP AS weather_timestamp,
    f[21]::DOUBLE AS temperature_f,
    f[22]::DOUBLE AS wind_chill_f,
    f[23]::DOUBLE AS humidity_pct,
    f[24]::DOUBLE AS pressure_in,
    f[25]::DOUBLE AS visibility_mi,
    f[26] AS wind_direction,
    f[27]::DOUBLE AS wind_speed_mph,
    f[28]::DOUBLE AS precipitation_in,
    f[29] AS weather_condition,
    f[30]::BOOLEAN AS amenity,
    f[31]::BOOLEAN AS bump,
    f[32]::BOOLEAN AS crossing,
    f[33]::BOOLEAN AS give_way,
    f[34]::BOOLEAN AS junction,
    f[35]::BOOLEAN AS no_exit,
    f[36]::BOOLEAN AS railway,
    f[37]::BOOLEAN AS roundabout,
    f[38]::BOOLEAN AS station,
    f[39]::BOOLEAN AS stop,
    f[40]::BOOLEAN AS traffic_calming,
    f[41]::BOOLEAN AS traffic_signal,
    f[42]::BOOLEAN AS turning_loop,
    f[43] AS sunrise_sunset,
    f[44] AS civil_twilight,
    f[45] AS nautical_twilight,
    f[46] AS astronomical_twilight
FROM {checked_records}
WHERE reason IS NULL
