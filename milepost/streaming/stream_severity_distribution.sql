WITH accidents AS (
    SELECT arg_max(severity, (received_at, message_id)) AS severity
    FROM accident_feed
    WHERE id IS NOT NULL AND severity BETWEEN 1 AND 4
    GROUP BY id
)
SELECT * FROM {severity_distribution}
