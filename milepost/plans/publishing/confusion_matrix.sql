WITH cells AS (
    SELECT
        model_name,
        label,
        prediction,
        count(*) AS row_count,
        sum(count(*)) OVER (PARTITION BY model_name, label) AS total
    FROM {usable_predictions}
    GROUP BY model_name, label, prediction
)
SELECT * EXCLUDE (total), (20000 * row_count + total) // (2 * total) / 100 AS label_pct FROM cells
