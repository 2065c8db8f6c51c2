WITH cities AS (
    SELECT state, city, count(*) AS n, sum(count(*)) OVER (PARTITION BY state) AS total
    FROM accidents
    WHERE state IS NOT NULL
    GROUP BY state, city
)
SELECT
    state,
    row_number() OVER (PARTITION BY state ORDER BY n DESC, city)::INTEGER AS city_rank,
    city,
    n AS accident_count,
    (20000 * n + total) // (2 * total) / 100 AS state_pct
FROM cities
WHERE city IS NOT NULL
QUALIFY city_rank <= 10
