WITH frame AS (SELECT COLUMNS(*)::VARCHAR FROM {prepare_model_frame}),
cells AS (SELECT feature, value, severity, count(*) AS n FROM frame UNPIVOT (value FOR feature IN (
    source, timezone, airport_code, wind_direction, weather_condition, sunrise_sunset,
    civil_twilight, nautical_twilight, astronomical_twilight, state,
    amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop,
    traffic_calming, traffic_signal, turning_loop
)) GROUP BY ALL),
margins AS (
    SELECT
        *,
        sum(n) OVER (PARTITION BY feature, value) AS with_value,
        sum(n) OVER (PARTITION BY feature, severity) AS with_severity
    FROM cells
),
statistics AS (
    SELECT
        feature,
        count(DISTINCT value) AS level_count,
        least(level_count, count(DISTINCT severity)) - 1 AS freedom,
        sum(n) AS total,
        greatest(sum(n * n / (with_value * with_severity)) - 1, 0) AS phi_square
    FROM margins
    GROUP BY feature
)
SELECT
    feature,
    level_count,
    if(freedom > 0, total * phi_square, 0) AS chi_square,
    sqrt(phi_square / nullif(freedom, 0)) AS cramers_v
FROM statistics
