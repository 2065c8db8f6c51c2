SELECT
    id,
    count(*) AS preceding_count,
    first(other ORDER BY gap, other) AS primary_id,
    min(gap) / 1000000 AS gap_seconds
FROM {close_accidents}
WHERE gap > 0
GROUP BY id
