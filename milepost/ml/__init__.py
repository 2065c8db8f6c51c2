"""Feature pipeline stages, data splits and model tuning on Spark ML."""
