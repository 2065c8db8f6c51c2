WITH angles AS (
    SELECT
        id,
        radians(if(isinf(start_lat), 'NaN'::DOUBLE, start_lat)) AS p,
        radians(if(isinf(start_lng), 'NaN'::DOUBLE, start_lng)) AS l,
        0.0066943799901413165e0 AS e2,
        6378137 / sqrt(1 - e2 * sin(p) * sin(p)) AS n
    FROM accidents
)
SELECT
    id,
    n * cos(p) * cos(l) AS ecef_x,
    n * cos(p) * sin(l) AS ecef_y,
    n * (1 - e2) * sin(p) AS ecef_z
FROM angles
