"""Deterministic train/test splits and cross-validation folds.

Assignment depends on a row's key rather than its position in a partition. Unlike with
``randomSplit``, a task retry or a change in partitioning cannot put a row in both splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, floor, when

from milepost.functions.numbers import md5_bucket, deterministic_rand
from milepost.operators.columns import existing_columns
from milepost.schema import TIME_AND_LOCATION_COLUMNS

TRAIN, TEST = "train", "test"
TRAIN_PERCENT = 60
SPLIT_SEED = 17


def row_key(df: DataFrame) -> Column:
    """Return the row's ``id``, falling back to its time and location."""
    fallback_key = concat_ws(" ", *existing_columns(df, TIME_AND_LOCATION_COLUMNS))
    return coalesce(*existing_columns(df, ["id"]), fallback_key)


def with_random_split(
    df: DataFrame, train_percent: float = TRAIN_PERCENT, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``split``, set to ``train`` with the given probability and ``test`` otherwise."""
    is_train = deterministic_rand(row_key(df), seed) < train_percent / 100
    return df.withColumn("split", when(is_train, TRAIN).otherwise(TEST))


def with_hash_split(df: DataFrame, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``bucket`` and ``split`` from the MD5 of ``id``, so other systems can reproduce them."""
    split = when(col("bucket") < train_percent, TRAIN).otherwise(TEST)
    return df.withColumn("bucket", md5_bucket(col("id"), 100)).withColumn(
        "split", split
    )


def assign_fold(df: DataFrame, num_folds: int, seed: int) -> Column:
    return floor(deterministic_rand(row_key(df), seed) * num_folds)


def training_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == TRAIN)


def holdout_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == TEST)
