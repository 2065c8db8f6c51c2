SELECT
    road_feature,
    count(*) AS accident_count,
    (20000 * count(*) FILTER (severity >= 3) + count(*)) // (2 * count(*)) / 100
        AS high_severity_pct
FROM accidents UNPIVOT (present FOR road_feature IN (
    amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop,
    traffic_calming, traffic_signal, turning_loop
))
WHERE present
GROUP BY road_feature
ORDER BY accident_count DESC, road_feature
