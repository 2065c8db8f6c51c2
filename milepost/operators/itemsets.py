"""Itemset aggregation over every combination of a fixed list of factors."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    sequence,
    when,
)

from milepost.operators.counting import sum_columns

FACTORS_PER_STEP = 6


def aggregate_itemsets(
    df: DataFrame, factors: Mapping[str, Column], *count_exprs: Column
) -> DataFrame:
    """Aggregate ``count_exprs`` for each observed itemset, over all rows that contain it.

    The ``factors`` output column holds the sorted factor names; the empty itemset covers all rows.
    A single pass reduces the input to one row per distinct bitmask of factors. These are then
    rolled up into subsets a few factors at a time, so the cost of the rollup depends on the number
    of factors rather than the number of rows.
    """
    names = sorted(factors)
    bits = [when(factors[name], 1 << i).otherwise(0) for i, name in enumerate(names)]
    totals = df.groupBy(reduce(operator.add, bits).alias("_set")).agg(*count_exprs)
    count_cols = totals.columns[1:]
    set_mask = col("_set")
    drop_mask = col("_left_out")
    for start_bit in range(0, len(names), FACTORS_PER_STEP):
        step = 1 << start_bit
        drop_masks = sequence(lit(0), lit((2**FACTORS_PER_STEP - 1) * step), lit(step))
        totals = (
            totals.withColumn("_left_out", explode(drop_masks))
            .filter(set_mask.bitwiseAND(drop_mask) == drop_mask)
            .groupBy((set_mask - drop_mask).alias("_set"))
            .agg(*sum_columns(*count_cols))
        )
    items = [
        when(set_mask.bitwiseAND(1 << i) != 0, name) for i, name in enumerate(names)
    ]
    return totals.select(array_compact(array(*items)).alias("factors"), *count_cols)
