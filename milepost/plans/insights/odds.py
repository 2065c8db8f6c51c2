"""Adjusted odds ratios of a severe accident for each risk factor.

Accidents are first counted by combination of factors. A logistic regression is then fitted to the
grouped counts with Newton's method, which takes a few iterations of one aggregation each.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    col,
    exp,
    explode,
    lit,
    to_json,
    transform,
    when,
    year,
    zeroifnull,
)

from milepost.functions.numbers import bucketize
from milepost.operators.columns import record, create_literal_df
from milepost.operators.counting import severity_counts, sum_columns
from milepost.plans.warehouse.analyses import VISIBILITY_RANGES, WIND_RANGES
from milepost.schema import BOOLEAN_COLUMNS
from milepost.scratch import materialize, scratch_scope
from milepost.sources.datasets import read_dataset

INTERCEPT = "intercept"
MAX_TERMS = 4096
MAX_ITERATIONS = 50
MAX_STEP_SIZE = 2.0


def factors() -> dict[str, Column]:
    """Return an indicator column for each factor.

    Calm wind and clear visibility are the reference levels. Bucket 0 means a missing reading.
    """
    wind, visibility = (
        zeroifnull(bucketize(col(ranges.column), ranges.limits))
        for ranges in (WIND_RANGES, VISIBILITY_RANGES)
    )
    return {
        **{flag: col(flag) for flag in BOOLEAN_COLUMNS},
        "night": col("sunrise_sunset") == "Night",
        **{f"wind_{bucket}": wind == bucket for bucket in (0, 2, 3, 4, 5)},
        **{f"visibility_{bucket}": visibility == bucket for bucket in range(5)},
    }


def adjusted_severity_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate severity odds ratios, adjusted for the other factors, provider, state and year.

    An L2 penalty of half the squared coefficients shrinks rare factors towards no effect. The
    ratios are null if all accidents are severe, or none are.
    """
    factor_terms = [when(condition, name) for name, condition in factors().items()]
    controls = {
        "source": col("source"),
        "state": col("state"),
        "year": year("start_time"),
    }
    levels = [
        to_json(record(control=name, level=value)) for name, value in controls.items()
    ]
    terms = array_compact(array(lit(INTERCEPT), *factor_terms, *levels)).alias("terms")
    with scratch_scope(spark):
        grouped_counts = materialize(
            severity_counts(read_dataset(spark, data_dir, "accidents"), terms)
        )
        by_term = grouped_counts.withColumn("term", explode("terms")).groupBy("term")
        totals = by_term.agg(*sum_columns("accident_count", "high_count")).limit(
            MAX_TERMS + 1
        )
        term_counts = {
            term: (row_count, high_count)
            for term, row_count, high_count in totals.collect()
        }
        if len(term_counts) > MAX_TERMS:
            raise ValueError(
                f"There are more than {MAX_TERMS} providers, states and years"
            )
        row_count, high_count = term_counts.get(INTERCEPT, (0, 0))
        defaults = dict.fromkeys(factors(), 1.0)
        ratios = (
            defaults | _fit_odds_ratios(grouped_counts, sorted(term_counts))
            if 0 < high_count < row_count
            else {}
        )
    return create_literal_df(
        spark,
        [
            (name, *term_counts.get(name, (0, 0)), ratios.get(name))
            for name in factors()
        ],
        "factor string, accident_count bigint, high_count bigint, odds_ratio double",
    )


def _fit_odds_ratios(
    grouped_counts: DataFrame, term_names: list[str]
) -> dict[str, float]:
    """Fit the logistic regression and return each term's exponentiated coefficient."""
    vocabulary = lit(term_names)
    indices = transform(
        "terms", lambda term: (array_position(vocabulary, term) - 1).cast("int")
    )
    grouped_counts = materialize(grouped_counts.withColumn("terms", indices))
    penalty_mask = np.array([name != INTERCEPT for name in term_names], float)
    coefficients = np.zeros(len(term_names))
    for _ in range(MAX_ITERATIONS):
        gradient, hessian = _compute_gradient_and_hessian(grouped_counts, coefficients)
        step = np.linalg.solve(
            hessian + np.diag(penalty_mask), gradient + penalty_mask * coefficients
        )
        step_norm = np.abs(step).max()
        coefficients -= step / max(1, step_norm / MAX_STEP_SIZE)
        if step_norm < 1e-3:
            return dict(zip(term_names, np.exp(coefficients).tolist()))
    raise RuntimeError(f"The odds didn't settle in {MAX_ITERATIONS} steps")


def _compute_gradient_and_hessian(
    grouped_counts: DataFrame, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and Hessian of the total log loss."""
    weights = lit(coefficients.tolist())
    margin = aggregate("terms", lit(0.0), lambda acc, term: acc + weights[term])
    prob = col("chance")
    row_count = col("accident_count")
    entries = (
        grouped_counts.withColumn("chance", 1 / (1 + exp(-margin)))
        .withColumn("row", explode("terms"))
        .withColumn("column", explode("terms"))
        .groupBy("row", "column")
        .agg(
            F.sum(row_count * prob - col("high_count")),
            F.sum(row_count * prob * (1 - prob)),
        )
    )
    row_idx, col_idx, *sums = (
        column.to_numpy() for column in entries.toArrow().columns
    )
    residual_sums, hessian = np.zeros((2, len(coefficients), len(coefficients)))
    residual_sums[row_idx, col_idx], hessian[row_idx, col_idx] = sums
    return residual_sums.diagonal(), hessian
