"""Helpers for selecting and reshaping columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}")


def existing_columns(df: DataFrame, names: Iterable[str]) -> tuple[str, ...]:
    """Return the ``names`` that are columns of ``df``, in the order given."""
    return tuple(name for name in names if name in df.columns)


def record(**fields: Column | str | int | float) -> Column:
    """Build a struct from ``fields``, treating non-column values as literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def aggregate_and_unpivot(
    df: DataFrame,
    label_col: str,
    aggs_by_label: Mapping[str, Mapping[str, Column | str | int]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute labelled sets of aggregates with the same schema, one row per group and label.

    All aggregates are computed in one pass and then unpivoted, so input rows are never duplicated
    per label. Labels are stored in ``label_col``.
    """
    structs = [
        record(**{label_col: label}, **fields)
        for label, fields in aggs_by_label.items()
    ]
    wide_df = df.groupBy(*keys).agg(array(*structs).alias("_summaries"))
    return wide_df.select(*keys, inline("_summaries"))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from query plan literals, so reading it needs no Python worker."""
    structs = [struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows]
    struct_array = array(*structs).cast(f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(struct_array))


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create one row per name, for reports that must also list names absent from the data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(names))).alias(column)
    )
