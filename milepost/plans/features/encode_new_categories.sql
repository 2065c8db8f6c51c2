WITH learned AS {category_index},
sizes AS (SELECT feature, count(*) AS size FROM learned GROUP BY feature),
encoded AS (
    SELECT message_id, feature, coalesce(category_index, size, 0)::DOUBLE AS code
    FROM {feed_categories}
    LEFT JOIN learned USING (feature, category)
    LEFT JOIN sizes USING (feature)
)
SELECT
    message_id,
    max(code) FILTER (feature = 'source') AS source_idx,
    max(code) FILTER (feature = 'timezone') AS timezone_idx,
    max(code) FILTER (feature = 'airport_code') AS airport_code_idx,
    max(code) FILTER (feature = 'wind_direction') AS wind_direction_idx,
    max(code) FILTER (feature = 'weather_condition') AS weather_condition_idx,
    max(code) FILTER (feature = 'sunrise_sunset') AS sunrise_sunset_idx,
    max(code) FILTER (feature = 'civil_twilight') AS civil_twilight_idx,
    max(code) FILTER (feature = 'nautical_twilight') AS nautical_twilight_idx,
    max(code) FILTER (feature = 'astronomical_twilight') AS astronomical_twilight_idx,
    max(code) FILTER (feature = 'state') AS state_idx
FROM encoded
GROUP BY message_id
