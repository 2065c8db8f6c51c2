"""Exact per-group statistics that require sorted values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, min_by, struct, when

from milepost.operators import running
from milepost.operators.columns import record
from milepost.operators.counting import sum_columns
from milepost.operators.joins import join_skewed
from milepost.scratch import materialize


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute ``row_count``, ``mean`` and a ``pN`` column for each percent N, per group.

    ``value_col`` must be non-null. ``pN`` is the nearest-rank percentile: the smallest value that
    is greater than or equal to at least N percent of the group's values.
    """
    counts = materialize(df.groupBy(struct(*keys).alias("_group"), value_col).count())
    totals = counts.groupBy("_group").agg(
        F.sum("count").alias("row_count"),
        (F.sum(col(value_col).cast("double") * col("count")) / F.sum("count")).alias(
            "mean"
        ),
    )
    cumulative = running.with_preceding_aggregates(
        join_skewed(counts, totals, ["_group"], size="row_count"),
        ["_group"],
        [value_col],
        smaller=running.total("count"),
    )
    scaled_rank = (col("smaller") + col("count")) * 100
    percentiles = [
        F.min(when(scaled_rank >= col("row_count") * pct, col(value_col))).alias(
            f"p{pct}"
        )
        for pct in percents
    ]
    summary = cumulative.groupBy("_group").agg(
        F.max("row_count").alias("row_count"), F.max("mean").alias("mean"), *percentiles
    )
    return summary.select("_group.*", *summary.columns[1:])


def peak_overlap(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Find the peak number of concurrent intervals per group, using a sweep line.

    Intervals are half-open, ``[start, end)``, and must not be empty. Returns the keys,
    ``row_count``, the peak as ``peak_open`` and the time it was first reached as ``peak_at``.
    """
    endpoints = array(
        record(moment=col(start_col), change=1, opened=1),
        record(moment=col(end_col), change=-1, opened=0),
    )
    by_time = intervals.select(*keys, inline(endpoints)).groupBy(*keys, "moment")
    cumulative = running.with_preceding_aggregates(
        by_time.agg(*sum_columns("change", "opened")),
        keys,
        ["moment"],
        before=running.total("change"),
    )
    open_count = col("before") + col("change")
    return cumulative.groupBy(*keys).agg(
        F.sum("opened").alias("row_count"),
        F.max(open_count).alias("peak_open"),
        min_by("moment", struct(-open_count, "moment")).alias("peak_at"),
    )
