WITH reports AS (
    SELECT *, start_time > lag(start_time) OVER in_order + INTERVAL 60 MINUTE AS after_gap
    FROM (SELECT DISTINCT message_id, id, city, state, start_time FROM accident_feed)
    WHERE id IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND start_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY city, state ORDER BY start_time)
),
runs AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY city, state ORDER BY start_time) AS run
    FROM reports
)
SELECT
    city,
    state,
    min(start_time) AS first_start,
    max(start_time) AS last_start,
    count(DISTINCT id) AS accident_count,
    count(*) AS report_count
FROM runs
GROUP BY city, state, run
HAVING accident_count >= 2
