WITH counts AS (
    SELECT severity, count(*) AS accident_count, (SELECT count(*) FROM accidents) AS total
    FROM accidents
    GROUP BY severity
)
SELECT severity, accident_count, (20000 * accident_count + total) // (2 * total) / 100 AS percentage
FROM counts
