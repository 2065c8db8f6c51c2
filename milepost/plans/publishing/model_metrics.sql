SELECT
    model_name,
    sum(actual_rows)::BIGINT AS row_count,
    sum(right_rows) / row_count AS accuracy,
    sum(f1 * actual_rows) / row_count AS f1,
    max(actual_rows) / row_count AS majority_share
FROM {per_class_metrics}
GROUP BY model_name
