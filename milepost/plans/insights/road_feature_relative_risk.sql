SELECT
    state,
    road_feature,
    count(*) FILTER (present) AS with_count,
    count(*) FILTER (present AND severity >= 3) AS with_high,
    count(*) FILTER (NOT present) AS without_count,
    count(*) FILTER (NOT present AND severity >= 3) AS without_high,
    (with_high / with_count) / (nullif(without_high, 0) / without_count) AS relative_risk
FROM accidents UNPIVOT (present FOR road_feature IN (
    amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop,
    traffic_calming, traffic_signal, turning_loop
))
WHERE state IS NOT NULL
GROUP BY state, road_feature
HAVING with_count > 0
