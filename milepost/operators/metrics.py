"""Classification metrics, all derived from confusion matrix counts computed in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, try_divide, when

from milepost.operators.columns import record
from milepost.operators.counting import sum_columns


def confusion_counts(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows per group, ``label`` and ``prediction``, skipping pairs with a null or NaN."""
    valid_df = predictions.dropna(subset=["label", "prediction"])
    return valid_df.groupBy(*keys, "label", "prediction").agg(
        F.count("*").alias("row_count")
    )


def class_metrics(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute row counts, precision, recall and F1 for each actual or predicted class."""
    label = col("label")
    prediction = col("prediction")
    count = col("row_count")
    true_positives = when(label == prediction, count).otherwise(0)
    contributions = array(
        record(
            class_label=label,
            actual_rows=count,
            predicted_rows=0,
            right_rows=true_positives,
        ),
        record(
            class_label=prediction, actual_rows=0, predicted_rows=count, right_rows=0
        ),
    )
    class_counts = (
        confusion_counts(predictions, keys)
        .select(*keys, inline(contributions))
        .groupBy(*keys, "class_label")
        .agg(*sum_columns("actual_rows", "predicted_rows", "right_rows"))
    )
    actual = col("actual_rows")
    predicted = col("predicted_rows")
    correct = col("right_rows")
    return class_counts.withColumns(
        {
            "precision": _ratio_or_zero(correct, predicted),
            "recall": _ratio_or_zero(correct, actual),
            "f1": _ratio_or_zero(2 * correct, actual + predicted),
        }
    )


def overall_metrics(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, ``accuracy``, support-weighted ``f1`` and ``majority_share``."""
    total_rows = F.sum("actual_rows")
    per_class = class_metrics(predictions, keys)
    return per_class.groupBy(*keys).agg(
        total_rows.alias("row_count"),
        (F.sum("right_rows") / total_rows).alias("accuracy"),
        (F.sum(col("f1") * col("actual_rows")) / total_rows).alias("f1"),
        (F.max("actual_rows") / total_rows).alias("majority_share"),
    )


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
