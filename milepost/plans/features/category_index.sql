SELECT
    feature,
    category,
    count(*) AS row_count,
    row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category)::INTEGER - 1
        AS category_index
FROM {prepare_model_frame} UNPIVOT (category FOR feature IN (
    source, timezone, airport_code, wind_direction, weather_condition, sunrise_sunset,
    civil_twilight, nautical_twilight, astronomical_twilight, state
))
GROUP BY feature, category
