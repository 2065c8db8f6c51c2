"""Accident table constraints, expressed as conditions that are true for violating rows."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, isnull, length, when

from milepost.functions.severity import has_valid_severity
from milepost.operators.columns import aggregate_and_unpivot
from milepost.schema import MAX_CODE_LENGTH, CODE_COLUMNS, REQUIRED_COLUMNS


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def has_missing_required() -> Column:
    return any_of(isnull(name) for name in REQUIRED_COLUMNS)


def is_overlong(code_col: str) -> Column:
    return length(code_col) > MAX_CODE_LENGTH


def has_overlong_code() -> Column:
    return any_of(is_overlong(name) for name in CODE_COLUMNS)


def first_violated_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null if there is none."""
    (name, is_violated), *remaining_rules = rules.items()
    violated_rule = when(is_violated, name)
    for name, is_violated in remaining_rules:
        violated_rule = violated_rule.when(is_violated, name)
    return violated_rule


def count_violations(accidents_df: DataFrame) -> DataFrame:
    """Count ``violations`` per ``rule`` in a single scan, returning one row per constraint."""
    counts = {
        "id_unique": F.count("id") - count_distinct("id"),
        **{f"{name}_not_null": count_if(isnull(name)) for name in REQUIRED_COLUMNS},
        "severity_range": count_if(~has_valid_severity()),
        **{f"{name}_length": count_if(is_overlong(name)) for name in CODE_COLUMNS},
    }
    aggs_by_rule = {rule: {"violations": count} for rule, count in counts.items()}
    return aggregate_and_unpivot(accidents_df, "rule", aggs_by_rule)
