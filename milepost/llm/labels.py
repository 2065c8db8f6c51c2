"""Human-annotated document labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def get_valid_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and a binary ``label`` for each document whose ``label_col`` values agree.

    Rows with a null id or a label other than 0 or 1 are ignored.
    """
    label = col(label_col).cast("int")
    return (
        labels_df.filter(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
