-- Every accident with every other that started up to an hour before and a kilometre away.
WITH points AS (
    SELECT id, epoch_us(start_time) AS t, radians(start_lat) AS p, radians(start_lng) AS l
    FROM accidents
    WHERE abs(start_lat) <= 90 AND abs(start_lng) <= 180
)
SELECT a.id, b.id AS other, a.t - b.t AS gap
FROM points AS a
JOIN points AS b ON b.t BETWEEN a.t - 3600000000 AND a.t
WHERE a.id <> b.id AND 2 * 6371000 * asin(sqrt(least(
    sin((a.p - b.p) / 2) ** 2 + cos(a.p) * cos(b.p) * sin((a.l - b.l) / 2) ** 2, 1
))) <= 1000
