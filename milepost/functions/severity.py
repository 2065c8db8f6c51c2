"""Severity predicates and the aggregates shared by most analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if

from milepost.functions.numbers import percent
from milepost.schema import SEVERITIES

HIGH_SEVERITY = 3


def is_high_severity(col_name: str = "severity") -> Column:
    return col(col_name) >= HIGH_SEVERITY


def has_valid_severity() -> Column:
    return col("severity").between(SEVERITIES[0], SEVERITIES[-1])


def accident_count() -> Column:
    return count("*").alias("accident_count")


def high_count() -> Column:
    return count_if(is_high_severity()).alias("high_count")


def high_severity_pct() -> Column:
    """Compute the high-severity percentage from the ``high_count`` and ``accident_count`` columns."""
    return percent(col("high_count"), col("accident_count")).alias("high_severity_pct")
