"""Fast approximate aggregations using sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
    year,
)

from milepost.functions.numbers import is_finite
from milepost.functions.severity import accident_count
from milepost.operators.columns import aggregate_and_unpivot
from milepost.operators.counting import severity_counts, sum_columns
from milepost.schema import MEASURE_COLUMNS
from milepost.sources.datasets import read_dataset

# 2**15 registers give a standard error of 0.6% using at most 32 KB per sketch.
SKETCH_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.99]
QUANTILE_ACCURACY = 2000


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accident locations and streets by state and year, by state, and overall.

    The rollup merges the yearly HyperLogLog sketches, so the accidents are scanned only once.
    """
    street_key = ("state", "city", "street")
    hashes = {
        "spot_count": xxhash64("start_lat", "start_lng"),
        "street_count": when(
            isnotnull("city") & isnotnull("street"), xxhash64(*street_key)
        ),
    }
    yearly = (
        read_dataset(spark, data_dir, "accidents")
        .filter(isnotnull("state"))
        .select("state", year("start_time"), *hashes.values())
        .toDF("state", "start_year", *hashes)
        .groupBy("state", "start_year")
        .agg(
            accident_count(),
            *(hll_sketch_agg(name, SKETCH_BITS).alias(name) for name in hashes),
        )
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hashes
    ]
    return yearly.rollup("state", "start_year").agg(
        *sum_columns("accident_count"), *estimates
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles of each measure's finite values, per severity."""
    finite_df = read_dataset(spark, data_dir, "accidents").select(
        "severity",
        *(when(is_finite(name), col(name)).alias(name) for name in MEASURE_COLUMNS),
    )
    agg_exprs = {
        name: {
            "value_count": count(name),
            "estimates": percentile_approx(name, PROBABILITIES, QUANTILE_ACCURACY),
        }
        for name in MEASURE_COLUMNS
    }
    quantiles = aggregate_and_unpivot(finite_df, "measure", agg_exprs, ["severity"])
    return quantiles.select(
        "*", posexplode("estimates").alias("place", "estimate")
    ).select(
        "measure",
        "severity",
        get(lit(PROBABILITIES), "place").alias("probability"),
        "value_count",
        "estimate",
    )


def approx_frequent_streets(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Return street names found in at least ``1 / one_in`` of the accidents with a non-null street.

    The counts are exact. Map-side aggregation means only per-name counts are shuffled, which is
    cheaper than a sketch and the second pass it requires.
    """
    accidents = read_dataset(spark, data_dir, "accidents").filter(isnotnull("street"))
    counts = accidents.groupBy("street").agg(count("*").alias("estimated_count"))
    total_count = accidents.select(count("*")).scalar()
    return counts.filter(col("estimated_count") * one_in >= total_count)


def sampled_severity_rates(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 17
) -> DataFrame:
    """Estimate each state's accident count and high-severity percentage from a random sample."""
    accidents = read_dataset(spark, data_dir, "accidents").filter(isnotnull("state"))
    sample = accidents.select("state", "severity").sample(
        fraction=1 / one_in, seed=seed
    )
    sample_size = col("accident_count")
    return severity_counts(sample, "state").select(
        "state",
        sample_size.alias("sample_rows"),
        (sample_size * one_in).alias("estimated_count"),
        (col("high_count") * 100 / sample_size).alias("estimated_high_pct"),
    )
