"""Categorical feature vocabularies for the training data and incoming reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from milepost.ml.categories import (
    CategoryIndexer,
    count_categories,
    with_category_index,
)
from milepost.ml.frame import category_value, get_labelled_rows
from milepost.operators.columns import create_names_df
from milepost.schema import CATEGORICAL_COLUMNS
from milepost.scratch import materialize
from milepost.sources.datasets import read_dataset


def _select_categories(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(*keys, *map(category_value, CATEGORICAL_COLUMNS))


def _read_training_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _select_categories(
        get_labelled_rows(read_dataset(spark, data_dir, "accidents"))
    )


def _read_feed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _select_categories(
        read_dataset(spark, data_dir, "accident_feed"), "message_id"
    ).distinct()


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical feature by descending frequency."""
    return with_category_index(
        count_categories(
            _read_training_categories(spark, data_dir), CATEGORICAL_COLUMNS
        )
    )


def encode_new_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feed with an indexer fitted on ``accidents``; unseen values get the last index."""
    indexer = CategoryIndexer().fit(_read_training_categories(spark, data_dir))
    return indexer.transform(_read_feed_categories(spark, data_dir)).drop(
        *CATEGORICAL_COLUMNS
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure categorical feature drift from ``accidents`` to the feed, to decide when to retrain.

    ``distance`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    baseline = _select_categories(
        read_dataset(spark, data_dir, "accidents")
    ).withColumn("new", lit(False))
    feed = (
        _read_feed_categories(spark, data_dir)
        .drop("message_id")
        .withColumn("new", lit(True))
    )
    counts = materialize(
        baseline.union(feed)
        .unpivot("new", list(CATEGORICAL_COLUMNS), "feature", "category")
        .groupBy("feature", "category")
        .agg(count_if(~col("new")).alias("old_rows"), count_if("new").alias("new_rows"))
    )
    totals = counts.groupBy("feature").agg(
        F.sum("old_rows").alias("old_total"), F.sum("new_rows").alias("new_total")
    )
    is_unseen = col("old_rows") == 0
    share_diff = try_divide("old_rows", "old_total") - try_divide(
        "new_rows", "new_total"
    )
    # Totals have one row per feature, so broadcast them. Placeholder rows keep empty features.
    all_features = create_names_df(spark, "feature", CATEGORICAL_COLUMNS)
    return (
        counts.join(broadcast(totals), "feature")
        .unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            count_if(is_unseen).alias("unseen_values"),
            zeroifnull(F.sum(when(is_unseen, col("new_rows")))).alias("unseen_rows"),
            (F.sum(F.abs(share_diff)) / 2).alias("distance"),
        )
    )
