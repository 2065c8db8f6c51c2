WITH ends AS (
    SELECT city, state, unnest([start_time, end_time]) AS moment, unnest([1, -1]) AS change
    FROM accidents
    WHERE city IS NOT NULL AND end_time > start_time
),
swept AS (
    SELECT *, sum(change) OVER (PARTITION BY city, state ORDER BY moment)::BIGINT AS open FROM ends
)
SELECT
    city,
    state,
    count(*) // 2 AS accident_count,
    max(open) AS peak_open,
    first(moment ORDER BY open DESC, moment) AS peak_at
FROM swept
GROUP BY city, state
