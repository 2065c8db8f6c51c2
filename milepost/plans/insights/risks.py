"""Analyses of the risk factors associated with high-severity accidents."""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    corr,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    nanvl,
    size,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from milepost.functions.numbers import bucketize, is_finite, rescale
from milepost.functions.severity import (
    accident_count,
    has_valid_severity,
    high_count,
    is_high_severity,
)
from milepost.ml.frame import category_value
from milepost.operators.columns import create_names_df, record, aggregate_and_unpivot
from milepost.operators.counting import counts_to_rates, severity_rates
from milepost.operators.itemsets import aggregate_itemsets
from milepost.plans.warehouse.analyses import VISIBILITY_RANGES, WIND_RANGES, Ranges
from milepost.schema import (
    CATEGORICAL_COLUMNS,
    BOOLEAN_COLUMNS,
    MEASURE_COLUMNS,
    SEVERITIES,
)
from milepost.scratch import materialize
from milepost.sources.datasets import read_dataset


def risk_factors() -> dict[str, Column]:
    """Return a boolean column for each road feature and adverse condition, keyed by name."""

    def nan_to_null(name: str) -> Column:
        return nanvl(name, lit(None))

    return {
        **{flag: col(flag) for flag in BOOLEAN_COLUMNS},
        "night": col("sunrise_sunset") == "Night",
        "low_visibility": nan_to_null("visibility_mi") < 3,
        "strong_wind": nan_to_null("wind_speed_mph") >= 25,
        "precipitation": nan_to_null("precipitation_in") > 0,
    }


def wind_visibility_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-severity rate by wind and visibility bin. Bin 0 holds missing readings."""

    def bin_index(ranges: Ranges) -> Column:
        return zeroifnull(bucketize(col(ranges.column), ranges.limits))

    return severity_rates(
        read_dataset(spark, data_dir, "accidents"),
        bin_index(WIND_RANGES).alias("wind_bin"),
        bin_index(VISIBILITY_RANGES).alias("visibility_bin"),
    )


def road_feature_relative_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative risk of high severity with vs. without each road feature, by state."""
    is_severe = is_high_severity()

    def contingency_counts(has_feature: Column) -> dict[str, Column]:
        return {
            "with_count": count_if(has_feature),
            "with_high": count_if(has_feature & is_severe),
            "without_count": count_if(~has_feature),
            "without_high": count_if(~has_feature & is_severe),
        }

    accidents = read_dataset(spark, data_dir, "accidents").filter(isnotnull("state"))
    aggregations = {flag: contingency_counts(col(flag)) for flag in BOOLEAN_COLUMNS}
    relative_risk = try_divide(
        try_divide("with_high", "with_count"),
        try_divide("without_high", "without_count"),
    )
    return (
        aggregate_and_unpivot(accidents, "road_feature", aggregations, ["state"])
        .filter(col("with_count") > 0)
        .withColumn("relative_risk", relative_risk)
    )


def frequent_risk_combinations(
    spark: SparkSession, data_dir: str, support_divisor: int = 1000
) -> DataFrame:
    """Return severity rates for risk factor itemsets with support >= ``1 / support_divisor``."""
    accidents = read_dataset(spark, data_dir, "accidents")
    itemsets = aggregate_itemsets(
        accidents, risk_factors(), accident_count(), high_count()
    )
    itemsets = materialize(itemsets.withColumn("factor_count", size("factors")))
    total = itemsets.select(F.max("accident_count")).scalar()
    is_frequent = (col("factor_count") > 0) & (
        col("accident_count") * support_divisor >= total
    )
    frequent = itemsets.filter(is_frequent).withColumn(
        "combination", array_join("factors", "+")
    )
    return counts_to_rates(
        frequent.select("combination", "factor_count", "accident_count", "high_count")
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among severity and the measure columns.

    Each pair uses only rows where both values are finite. A first pass collects each pair's min
    and max values, which are used to detect constant columns reliably and to rescale values so
    that extreme outliers don't overflow. All pairs are then computed in a single aggregation.
    """
    columns = ("severity", *MEASURE_COLUMNS)
    finite_df = read_dataset(spark, data_dir, "accidents").select(
        *(
            when(is_finite(name), col(name).cast("double")).alias(name)
            for name in columns
        )
    )
    pair_exprs = {
        (a, b): f"if({b} IS NULL, NULL, {a})" for a, b in permutations(columns, 2)
    }
    bounds = finite_df.selectExpr(
        *(f"array(min({expr}), max({expr}))" for expr in pair_exprs.values())
    )
    ranges = dict(zip(pair_exprs, bounds.first()))

    def summarize_pair(a: str, b: str) -> Column:
        correlation = lit(None).cast("double")
        if all(
            min_value != max_value
            for min_value, max_value in (ranges[a, b], ranges[b, a])
        ):
            pearson = corr(rescale(a, *ranges[a, b]), rescale(b, *ranges[b, a]))
            correlation = greatest(lit(-1.0), least(lit(1.0), pearson))
        pair_count = F.expr(f"count({a}, {b})")
        return record(
            column_a=a, column_b=b, pair_count=pair_count, correlation=correlation
        )

    summaries = array(*(summarize_pair(a, b) for a, b in combinations(columns, 2)))
    return finite_df.agg(summaries.alias("pairs")).select(inline("pairs"))


def category_severity_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between severity and each category and flag."""
    features = [*CATEGORICAL_COLUMNS, *BOOLEAN_COLUMNS]
    accidents = read_dataset(spark, data_dir, "accidents").filter(has_valid_severity())
    feature_values = accidents.select(
        "severity",
        *(category_value(name) for name in CATEGORICAL_COLUMNS),
        *(
            when(col(name), "true").otherwise("false").alias(name)
            for name in BOOLEAN_COLUMNS
        ),
    ).unpivot("severity", features, "feature", "value")
    contingency_table = materialize(
        feature_values.groupBy("feature", "value").agg(
            count("*").alias("rows"),
            *(count_if(col("severity") == n).alias(f"rows_{n}") for n in SEVERITIES),
        )
    )
    marginal_totals = contingency_table.groupBy("feature").agg(
        F.sum("rows").alias("total"),
        *(F.sum(f"rows_{level}").alias(f"total_{level}") for level in SEVERITIES),
    )

    def chi2_term(level: int) -> Column:
        expected = col("rows") / col("total") * col(f"total_{level}")
        return zeroifnull(try_divide((col(f"rows_{level}") - expected) ** 2, expected))

    num_severities = sum(
        (col(f"total_{level}") > 0).cast("int") for level in SEVERITIES
    )
    # The marginal totals are small enough to broadcast: one row for each of the 23 features.
    summary = (
        contingency_table.join(broadcast(marginal_totals), "feature")
        .groupBy("feature", "total", num_severities.alias("severities"))
        .agg(
            count("*").alias("levels"),
            F.sum(sum(map(chi2_term, SEVERITIES))).alias("chi"),
        )
    )
    min_dof = least("levels", "severities") - 1
    all_features = create_names_df(spark, "feature", features)
    return all_features.join(summary, "feature", "left").select(
        "feature",
        zeroifnull("levels").alias("level_count"),
        when(min_dof > 0, col("chi")).otherwise(0.0).alias("chi_square"),
        sqrt(try_divide("chi", col("total") * min_dof)).alias("cramers_v"),
    )
