WITH stored AS (SELECT * EXCLUDE (state), state FROM accidents WHERE state <> ''),
winners AS (
    SELECT * EXCLUDE (message_id, received_at, state), state
    FROM accident_feed
    WHERE id IS NOT NULL AND source IS NOT NULL AND start_time IS NOT NULL
        AND start_lat IS NOT NULL AND start_lng IS NOT NULL AND severity BETWEEN 1 AND 4
        AND length(state) IN (1, 2) AND coalesce(length(country), 0) <= 2
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM stored WHERE id NOT IN (SELECT id FROM winners)
UNION ALL
SELECT *, if(id IN (SELECT id FROM stored), 'updated', 'inserted') FROM winners
