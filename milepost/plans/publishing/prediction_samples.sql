SELECT 'Predictions sample:' AS tag, model_name, row_no, label AS actual, prediction AS predicted
FROM model_predictions
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY row_no) <= 10
