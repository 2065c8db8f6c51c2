"""Histogram sort: compute splitters from key histograms, then shuffle each row once.

See Kale and Krishnan, "A comparison based parallel sorting algorithm", ICPP 1993. Each pass sums
the exact weight between candidate boundaries over a narrow table of keys. A bin containing an unmet
target is split on the 256 values of the first byte in which its keys differ. There is no sampling,
so splitters are independent of the input partitioning and retried tasks partition rows identically.
"""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    lit,
    lpad,
    row_number,
    substring,
    unhex,
    when,
)

from milepost.llm.runtime import unique_column_name
from milepost.llm.words import counts_to_bounds
from milepost.scratch import materialize, scratch_scope


class Bin(NamedTuple):
    """Row count and total weight for the keys from ``low`` to ``high``, inclusive."""

    low: bytes
    high: bytes
    rows: int
    weight: int


def to_sort_key(number: Column) -> Column:
    """Encode an integer as an order-preserving 8-byte key. Null maps to the smallest key."""
    unsigned = coalesce(number.cast("long").bitwiseXOR(lit(-(2**63))), lit(0))
    return unhex(lpad(F.hex(unsigned), 16, "0"))


def histogram_sort(
    df: DataFrame,
    key: Column,
    weight: Column,
    num_shards: int = 1,
    tolerance: float = 0.005,
) -> DataFrame:
    """Sort ``df`` by the bytes of ``key`` into ``num_shards`` ranges of nearly equal ``weight``.

    Adds ``shard``, ``slot`` (the zero-based row index in the shard) and ``shard_offset`` (the total
    weight of preceding rows in the shard). Each splitter is within ``tolerance`` times the mean
    shard weight of its target, or as close as duplicate keys allow. Rows with the same key stay
    together, in unspecified order.

    Shards are subdivided into about as many ranges as there are shuffle partitions, so that no
    task has to sort or number a whole shard.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError("shards must be positive, and tolerance must not be negative")
    spark = df.sparkSession
    key = coalesce(key.cast("binary"), lit(b""))
    weight = coalesce(weight.cast("long"), lit(0))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with scratch_scope(spark):
        keys_df = materialize(df.select(key.alias("key"), weight.alias("weight")))
        bins = _refine_bins(keys_df, num_shards, tolerance, num_partitions) or [
            Bin(b"", b"", 0, 0)
        ]

    cum_rows = counts_to_bounds([bin_.rows for bin_ in bins])
    cum_weights = counts_to_bounds([bin_.weight for bin_ in bins])
    shard_starts, _ = _find_shard_boundaries(cum_weights, num_shards)
    starts = np.union1d(
        shard_starts, _find_shard_boundaries(cum_weights, num_partitions)[0]
    )
    starts = starts[starts < len(bins)]
    shard_ids = np.searchsorted(shard_starts, starts, side="right") - 1

    key_col, weight_col, partition_col = (
        unique_column_name(df, name) for name in ("key", "weight", "part")
    )

    def lookup_by_partition(values: np.ndarray) -> Column:
        return lit(values.tolist()).cast("array<long>")[col(partition_col)]

    def partition_offset(cum_totals: np.ndarray) -> Column:
        return lookup_by_partition(
            cum_totals[starts] - cum_totals[shard_starts[shard_ids]]
        )

    window = Window.partitionBy(partition_col).orderBy(key_col)
    running_weight = F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    shard_columns = {
        "shard": lookup_by_partition(shard_ids).cast("int"),
        "slot": partition_offset(cum_rows) + row_number().over(window) - 1,
        "shard_offset": partition_offset(cum_weights)
        + running_weight
        - col(weight_col),
    }
    return (
        df.withColumns({key_col: key, weight_col: weight})
        .withColumn(
            partition_col, _search_sorted(col(key_col), [bins[i].low for i in starts])
        )
        .repartitionById(len(starts), col(partition_col))
        .withColumns(shard_columns)
        .drop(key_col, weight_col, partition_col)
    )


def _refine_bins(
    keys_df: DataFrame, num_shards: int, tolerance: float, num_partitions: int
) -> list[Bin]:
    """Iteratively refine the histogram and return its bins in key order.

    Each pass splits fewer than ``num_shards + num_partitions`` bins, each into at most 257.
    """
    bins = _collect_histogram(keys_df, substring("key", 1, 1))
    while bins:
        cum_weights = counts_to_bounds([bin_.weight for bin_ in bins])
        edges, targets = _find_shard_boundaries(cum_weights, num_shards)
        unmet = targets[
            np.abs(cum_weights[edges] - targets)
            > tolerance * cum_weights[-1] / num_shards
        ]
        oversized = np.flatnonzero(
            np.diff(cum_weights) > cum_weights[-1] / num_partitions
        )
        candidates = np.union1d(np.searchsorted(cum_weights, unmet) - 1, oversized)
        bins_to_split = [bins[i] for i in candidates if bins[i].low != bins[i].high]
        if not bins_to_split:
            break
        bins = sorted(
            {*bins} - {*bins_to_split} | {*_split_bins(keys_df, bins_to_split)}
        )
    return bins


def _split_bins(keys_df: DataFrame, bins: Sequence[Bin]) -> list[Bin]:
    lows = [bin_.low for bin_ in bins]
    highs = [bin_.high for bin_ in bins]
    prefix_lengths = [len(commonprefix([bin_.low, bin_.high])) + 1 for bin_ in bins]
    key, bin_index = col("key"), col("bin")
    binned_df = keys_df.withColumn("bin", _search_sorted(key, lows))
    in_range_df = binned_df.filter(
        key.between(lit(lows)[bin_index], lit(highs)[bin_index])
    )
    return _collect_histogram(
        in_range_df, substring(key, 1, lit(prefix_lengths)[bin_index])
    )


def _collect_histogram(keys_df: DataFrame, prefix: Column) -> list[Bin]:
    bins_df = keys_df.groupBy(prefix).agg(
        F.min("key"), F.max("key"), count("*"), F.sum("weight")
    )
    return sorted(
        Bin(bytes(low), bytes(high), *sizes)
        for _, low, high, *sizes in bins_df.collect()
    )


def _find_shard_boundaries(
    cum_weights: np.ndarray, num_ranges: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best start bin and the target cumulative weight of each equal-weight range."""
    targets = np.arange(num_ranges) * (cum_weights[-1] / num_ranges)
    return np.searchsorted((cum_weights[:-1] + cum_weights[1:]) / 2, targets), targets


def _search_sorted(key: Column, sorted_values: list[bytes]) -> Column:
    """Binary search for the index of the last value <= ``key``, or 0 if there is none."""
    values = lit(sorted_values)
    steps = lit(
        [2**power for power in reversed(range(len(sorted_values).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(values, index + step) <= key, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance)
