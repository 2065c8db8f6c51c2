"""Spark jobs, organised by subject area.

Each module exposes DataFrame transformations and *queries*: functions that take
``(spark, data_dir)``, read the Parquet datasets in ``data_dir`` and return the result. Queries that
write output also take a ``workspace``, which defaults to a new one in the shared directory.
"""
