"""Numeric helpers: percentages, bucketing and deterministic random values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    conv,
    expr,
    lit,
    md5,
    nullifzero,
    pmod,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)


def is_finite(col: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(col) < math.inf


def unit_scale_factor(min_value: float, max_value: float) -> float:
    """Return a factor that scales this range to about unit magnitude, so squaring can't overflow.

    The factor is a power of two, so scaling loses no precision.
    """
    _, exponent = math.frexp(max(abs(min_value), abs(max_value)))
    return 2.0 ** -min(max(exponent, -1000), 1000)


def rescale(col_name: str, min_value: float, max_value: float) -> Column:
    """Return a column's offset from ``min_value``, multiplied by its ``unit_scale_factor``."""
    scale = unit_scale_factor(min_value, max_value)
    return expr(f"`{col_name}` * double('{scale!r}') - double('{min_value * scale!r}')")


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer floor division, exact over the full range of a long."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def percent(count: Column, total: Column) -> Column:
    """Return ``count / total`` in percent, rounded half up to two decimals; null if ``total`` is 0.

    Rounding uses integer arithmetic, so floating-point error can't affect ties.
    """
    basis_points = call_function("div", count * 20_000 + total, nullifzero(total * 2))
    return basis_points / 100.0


def bucketize(
    value: Column, upper_bounds: Sequence[float], labels: Sequence | None = None
) -> Column:
    """Return the label of the first bin whose upper bound exceeds ``value``, or the last label.

    Labels default to 1, 2, ... NaN falls in the last bin and null stays null.
    """
    labels = range(1, len(upper_bounds) + 2) if labels is None else labels
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("Bins need one more label than limits")
    bin_expr = when(value.isNull(), None)
    for upper_bound, label in zip(upper_bounds, labels):
        bin_expr = bin_expr.when(value < upper_bound, label)
    return bin_expr.otherwise(labels[-1])


def deterministic_rand(key: Column, seed: int) -> Column:
    """Hash each key to a uniform pseudorandom number in [0, 1).

    Unlike ``rand``, the result is stable across task retries and repartitioning.
    """
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def md5_bucket(key: Column, num_buckets: int) -> Column:
    """Bucket a key by the first eight hex digits of its MD5, which any system can reproduce."""
    return (conv(substring(md5(key), 1, 8), 16, 10).cast("long") % num_buckets).cast(
        "int"
    )
