WITH days AS (
    SELECT
        state,
        start_time::DATE AS start_date,
        count(*) AS accident_count,
        count(*) FILTER (severity >= 3) AS high_count
    FROM accidents
    WHERE state IS NOT NULL
    GROUP BY ALL
)
SELECT own.*, coalesce(sum(other.accident_count), 0)::BIGINT AS prior_count
FROM days AS own
LEFT JOIN days AS other
    ON other.state = own.state AND own.start_date - other.start_date BETWEEN 1 AND 28
WHERE own.accident_count >= 5
GROUP BY ALL
HAVING 28 * own.accident_count > 3 * prior_count
