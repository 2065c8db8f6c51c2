WITH RECURSIVE pairs AS MATERIALIZED {close_accidents},
links AS MATERIALIZED (SELECT id, other FROM pairs UNION ALL SELECT other, id FROM pairs),
reached (id, origin) AS (
    SELECT id, id FROM links GROUP BY id HAVING min(other) > id
    UNION
    SELECT other, origin FROM reached JOIN links USING (id)
),
chains AS (SELECT id, min(origin) AS chain FROM reached GROUP BY id)
SELECT
    id,
    arg_min(id, (start_time, id)) OVER whole AS chain_id,
    count(*) OVER whole AS chain_size,
    max(severity) OVER whole AS chain_severity
FROM accidents JOIN chains USING (id)
WINDOW whole AS (PARTITION BY chain)
