WITH old AS (
    SELECT feature, coalesce(value, 'unknown') AS category, count(*) AS old_rows
    FROM accidents UNPIVOT INCLUDE NULLS (value FOR feature IN (
        source, timezone, airport_code, wind_direction, weather_condition, sunrise_sunset,
        civil_twilight, nautical_twilight, astronomical_twilight, state
    ))
    GROUP BY ALL
),
new AS (SELECT feature, category, count(*) AS new_rows FROM {feed_categories} GROUP BY ALL)
SELECT
    feature,
    count(*) FILTER (old_rows IS NULL) AS unseen_values,
    coalesce(sum(new_rows) FILTER (old_rows IS NULL), 0)::BIGINT AS unseen_rows,
    sum(abs(
        coalesce(old_rows, 0) / (SELECT nullif(count(*), 0) FROM accidents)
        - coalesce(new_rows, 0) / (SELECT nullif(count(DISTINCT message_id), 0) FROM accident_feed)
    )) / 2 AS distance
FROM old FULL JOIN new USING (feature, category)
GROUP BY feature
