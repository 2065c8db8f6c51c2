"""Running aggregates that scale to groups of any size.

A plain window function processes a whole group in one task. This module instead range-partitions
the rows into evenly sized partitions, regardless of group boundaries. The window runs within each
partition, and its result is combined with the group's aggregate over all preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    greatest,
    least,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from milepost.scratch import materialize


class RunningAggregate(NamedTuple):
    """An input column, its aggregate function, and a null-safe combiner for partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the rows that strictly precede each row in its group.

    ``order_by`` must be unique within a group. Null keys are treated as equal.
    """
    # Range boundaries are sampled, so materialize to give both uses below the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    # At most one row per partition to broadcast: only its first group can have started earlier.
    prefixes = broadcast(_compute_partition_prefixes(partitioned, keys, columns))
    # Keep one task per partition. Hash partitioning or AQE would merge some of them.
    repartitioned = partitioned.repartitionById(
        len(partitioned.inputFiles()) or 1, "_slice"
    )
    joined = repartitioned.withColumn("_part", struct(*keys, "_slice")).join(
        prefixes, "_part", "left"
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    result_cols = [
        spec.combine(
            col(f"_carried_{name}"), spec.aggregate(spec.value).over(window)
        ).alias(name)
        for name, spec in columns.items()
    ]
    return joined.select(*df.columns, *result_cols)


def _compute_partition_prefixes(
    partitioned: DataFrame, keys: Sequence[str], columns: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate a group's preceding partitions, for each partition it spans after the first.

    Only the first and last group in a partition can span other partitions.
    """
    keyed = partitioned.withColumn("_part", struct(*keys, "_slice"))
    boundaries = keyed.groupBy("_slice").agg(
        array(F.min("_part"), F.max("_part")).alias("_ends")
    )
    boundaries = broadcast(boundaries.select(explode("_ends").alias("_part")))
    boundary_rows = keyed.join(boundaries, "_part", "left_semi")
    partial_aggs = boundary_rows.groupBy(*keys, "_slice").agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    prefixes = partial_aggs.select(
        struct(*keys, "_slice").alias("_part"),
        row_number().over(window).alias("_place"),
        *(
            spec.aggregate(name).over(preceding_window).alias(f"_carried_{name}")
            for name, spec in columns.items()
        ),
    )
    return prefixes.filter(col("_place") > 1).drop("_place")
