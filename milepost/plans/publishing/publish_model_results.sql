SELECT
    name || ': classes=4, features=41' AS model,
    (SELECT count(*) FROM model_predictions WHERE model_name = name) AS prediction_rows,
    accuracy,
    f1
FROM (VALUES ('model1'), ('model2')) AS models (name)
LEFT JOIN {model_metrics} AS scores ON scores.model_name = name
