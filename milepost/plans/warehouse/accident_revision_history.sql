WITH reports AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at NULLS FIRST, message_id) AS step
    FROM (
        SELECT DISTINCT * FROM accident_feed WHERE id IS NOT NULL
        UNION ALL BY NAME
        SELECT * FROM accidents
    )
),
cells AS (
    SELECT accident, step, name, value
    FROM (
        SELECT id AS accident, step, COLUMNS(* EXCLUDE (message_id, received_at, step))::VARCHAR
        FROM reports
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (accident, step))))
),
places AS (SELECT column_name AS name, row_number() OVER () AS place FROM (DESCRIBE accidents)),
changes AS (
    SELECT later.accident AS id, later.step, list(name ORDER BY place) AS changed_columns
    FROM cells AS later JOIN cells AS earlier USING (accident, name) JOIN places USING (name)
    WHERE later.step = earlier.step + 1 AND later.value IS DISTINCT FROM earlier.value
    GROUP BY ALL
)
SELECT
    id,
    (row_number() OVER in_order)::INTEGER AS version,
    message_id,
    received_at AS valid_from,
    lead(received_at) OVER in_order AS valid_to,
    lead(step) OVER in_order IS NULL AS is_current,
    coalesce(changed_columns, []) AS changed_columns,
    severity,
    state,
    end_time
FROM reports LEFT JOIN changes USING (id, step)
WHERE step = 1 OR changes.changed_columns IS NOT NULL
WINDOW in_order AS (PARTITION BY id ORDER BY step)
