WITH cells AS (
    SELECT
        id,
        unnest(range(9)) AS position,
        unnest([
            'severity', 'distance_mi', 'temperature_f', 'wind_chill_f', 'humidity_pct',
            'pressure_in', 'visibility_mi', 'wind_speed_mph', 'precipitation_in'
        ]) AS name,
        unnest([
            severity, distance_mi, temperature_f, wind_chill_f, humidity_pct,
            pressure_in, visibility_mi, wind_speed_mph, precipitation_in
        ]) AS value
    FROM accidents
),
pairs AS (
    SELECT
        a.name AS column_a,
        b.name AS column_b,
        if(isfinite(a.value) AND isfinite(b.value), a.value, NULL) AS x,
        if(isfinite(a.value) AND isfinite(b.value), b.value, NULL) AS y
    FROM cells AS a JOIN cells AS b ON a.id = b.id AND a.position < b.position
)
SELECT
    column_a,
    column_b,
    count(x) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY column_a, column_b
