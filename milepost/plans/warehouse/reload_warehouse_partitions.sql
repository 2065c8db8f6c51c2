WITH loaded AS {build_warehouse_table},
warehouse AS (
    SELECT state, id, start_time, 'kept' AS origin
    FROM accidents
    WHERE state <> '' AND state NOT IN (SELECT state FROM loaded)
    UNION ALL
    SELECT state, id, start_time, if(state IN (SELECT state FROM accidents), 'replaced', 'added')
    FROM loaded
)
SELECT
    state,
    origin,
    count(*) AS accident_count,
    count(DISTINCT id) AS id_count,
    min(start_time) AS first_start,
    max(start_time) AS last_start
FROM warehouse
GROUP BY state, origin
