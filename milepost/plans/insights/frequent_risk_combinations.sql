WITH RECURSIVE conditions AS (
    SELECT
        *,
        sunrise_sunset = 'Night' AS night,
        visibility_mi < 3 AS low_visibility,
        wind_speed_mph >= 25 AND NOT isnan(wind_speed_mph) AS strong_wind,
        precipitation_in > 0 AND NOT isnan(precipitation_in) AS precipitation
    FROM accidents
),
factors AS (SELECT id, severity, factor FROM conditions UNPIVOT (present FOR factor IN (
    amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop,
    traffic_calming, traffic_signal, turning_loop, night, low_visibility, strong_wind, precipitation
)) WHERE present),
subsets AS (
    SELECT id, severity, [factor] AS names FROM factors
    UNION ALL
    SELECT id, severity, list_append(names, factor)
    FROM subsets JOIN factors USING (id, severity)
    WHERE factor > names[-1]
)
SELECT
    array_to_string(names, '+') AS combination,
    len(names)::INTEGER AS factor_count,
    count(*) AS accident_count,
    (20000 * count(*) FILTER (severity >= 3) + count(*)) // (2 * count(*)) / 100
        AS high_severity_pct
FROM subsets
GROUP BY names
HAVING 1000 * count(*) >= (SELECT count(*) FROM accidents)
