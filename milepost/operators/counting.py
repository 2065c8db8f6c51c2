"""Counts, percentages and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from milepost.functions.numbers import percent
from milepost.functions.severity import accident_count, high_count, high_severity_pct


def count_by(accidents_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``accident_count`` per group."""
    return accidents_df.groupBy(*keys).agg(accident_count())


def severity_counts(accidents_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``accident_count`` and ``high_count`` per group."""
    return accidents_df.groupBy(*keys).agg(accident_count(), high_count())


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def counts_to_rates(counts_df: DataFrame) -> DataFrame:
    """Replace ``high_count`` with ``high_severity_pct``."""
    return counts_df.select("*", high_severity_pct()).drop("high_count")


def severity_rates(accidents_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``accident_count`` and ``high_severity_pct`` per group."""
    return counts_to_rates(severity_counts(accidents_df, *keys))


def grand_total(counts_df: DataFrame, name: str) -> Column:
    """Sum a column in a scalar subquery, avoiding a window's single-partition shuffle."""
    return counts_df.select(F.sum(name)).scalar()


def with_percentage(counts_df: DataFrame) -> DataFrame:
    """Add each group's ``percentage`` of the total ``accident_count``."""
    with_total_df = counts_df.withColumn(
        "_total", grand_total(counts_df, "accident_count")
    )
    percentage = percent(col("accident_count"), col("_total"))
    return with_total_df.withColumn("percentage", percentage).drop("_total")


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str = "position"
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).alias(rank_col)
    return df.orderBy(*order_by).limit(n).select(row_number, "*")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark applies the limit before the shuffle (``WindowGroupLimit``), so each task shuffles at
    most ``n`` rows per group, however large the group is.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
