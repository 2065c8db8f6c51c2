"""Road accident data on Apache Spark: ingestion, warehousing, model training and streaming."""

__version__ = "0.1.0"
