WITH cells AS (
    SELECT id, label, unnest(features) AS value, generate_subscripts(features, 1) AS position
    FROM {assemble_feature_vectors}
),
deviations AS (
    SELECT position, nullif(stddev_samp(value - least_value), 0) AS deviation
    FROM (SELECT *, min(value) OVER (PARTITION BY position) AS least_value FROM cells)
    GROUP BY position
)
SELECT id, label, list(coalesce(value / deviation, 0) ORDER BY position) AS features
FROM cells JOIN deviations USING (position)
GROUP BY id, label
