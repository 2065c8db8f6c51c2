"""Deduplicate rows by key, using map-side aggregation to avoid shuffling duplicates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct

from milepost.operators.joins import join_skewed
from milepost.scratch import materialize


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by``. Null keys are treated as equal.

    ``aggs`` are computed over all rows of each key and added as extra columns.
    """
    return _deduplicate(min_by, df, keys, order_by, aggs)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Keep the last row per key, ordered by ``order_by``. Otherwise the same as ``keep_first``."""
    return _deduplicate(max_by, df, keys, order_by, aggs)


def find_duplicate_positions(df: DataFrame, key: str, position_col: str) -> DataFrame:
    """Return the key and position of all but the first row per key, for anti-joining wide rows."""
    first_position = F.min(position_col).alias("_first")
    row_count = count("*").alias("_copies")
    duplicate_keys_df = materialize(
        df.groupBy(key).agg(first_position, row_count).filter("_copies > 1")
    )
    if duplicate_keys_df.isEmpty():
        # An explicit limit(0) lets the optimizer prune downstream joins and their scans.
        return df.select(key, position_col).limit(0)
    joined_df = join_skewed(
        df.select(key, position_col), duplicate_keys_df, [key], size="_copies"
    )
    return materialize(
        joined_df.filter(col(position_col) > col("_first")).select(key, position_col)
    )


def _deduplicate(
    select_row: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: dict[str, Column],
) -> DataFrame:
    selected_row = select_row(struct(*df.columns), struct(*order_by)).alias("_kept")
    grouped_df = df.groupBy(*keys).agg(
        selected_row, *(agg.alias(name) for name, agg in aggs.items())
    )
    return grouped_df.select("_kept.*", *aggs)
