WITH angles AS (
    SELECT
        id,
        year(start_time)::DOUBLE AS year_num,
        2 * pi() * (month(start_time) - 1) / 11 AS m,
        2 * pi() * (day(start_time) - 1) / 30 AS d,
        2 * pi() * hour(start_time) / 23 AS h
    FROM accidents
)
SELECT
    id, year_num,
    sin(m) AS month_sin, cos(m) AS month_cos,
    sin(d) AS day_sin, cos(d) AS day_cos,
    sin(h) AS hour_sin, cos(h) AS hour_cos
FROM angles
