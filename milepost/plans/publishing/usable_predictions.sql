SELECT * FROM model_predictions WHERE NOT isnan(label) AND NOT isnan(prediction)
