WITH ratings AS (
    SELECT start_time, start_lat, start_lng, source, max(severity) AS severity
    FROM accidents
    WHERE abs(start_lat) <= 90 AND abs(start_lng) <= 180 AND (start_lat <> 0 OR start_lng <> 0)
    GROUP BY ALL
)
SELECT
    a.source AS source_a,
    b.source AS source_b,
    count(*) AS pair_count,
    (20000 * count(*) FILTER (a.severity = b.severity) + pair_count) // (2 * pair_count) / 100
        AS agreement_pct,
    avg(b.severity - a.severity) AS mean_difference
FROM ratings AS a JOIN ratings AS b USING (start_time, start_lat, start_lng)
WHERE a.source < b.source
GROUP BY source_a, source_b
