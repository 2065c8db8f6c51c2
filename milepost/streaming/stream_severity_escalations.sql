SELECT
    *,
    lag(message_id) OVER revisions AS previous_message_id,
    lag(severity) OVER revisions AS previous_severity
FROM (SELECT DISTINCT message_id, id, received_at, severity FROM accident_feed)
WHERE id IS NOT NULL AND severity BETWEEN 1 AND 4
WINDOW revisions AS (PARTITION BY id ORDER BY received_at, message_id)
QUALIFY severity >= 3 AND previous_severity <= 2
