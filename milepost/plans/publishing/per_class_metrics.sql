WITH involved AS (
    SELECT *, unnest(list_distinct([label, prediction])) AS class_label FROM {usable_predictions}
)
SELECT
    model_name,
    class_label,
    count(*) FILTER (label = class_label) AS actual_rows,
    count(*) FILTER (prediction = class_label) AS predicted_rows,
    count(*) FILTER (label = prediction) AS right_rows,
    right_rows / greatest(predicted_rows, 1) AS precision,
    right_rows / greatest(actual_rows, 1) AS recall,
    2 * right_rows / (actual_rows + predicted_rows) AS f1
FROM involved
GROUP BY model_name, class_label
