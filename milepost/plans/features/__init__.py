"""Feature engineering steps for the severity models."""
