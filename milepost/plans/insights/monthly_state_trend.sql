WITH months AS (
    SELECT
        state,
        date_trunc('month', start_time)::DATE AS month_start,
        count(*) AS accident_count,
        (20000 * count(*) FILTER (severity >= 3) + count(*)) // (2 * count(*)) / 100
            AS high_severity_pct
    FROM accidents
    WHERE state IS NOT NULL
    GROUP BY ALL
)
SELECT
    own.*,
    sum(if(other.month_start = own.month_start - INTERVAL 1 YEAR, other.accident_count, 0))::BIGINT
        AS year_before_count,
    sum(if(other.month_start > own.month_start - INTERVAL 1 YEAR, other.accident_count, 0))::BIGINT
        AS trailing_year_count
FROM months AS own
JOIN months AS other ON other.state = own.state AND other.month_start <= own.month_start
GROUP BY ALL
