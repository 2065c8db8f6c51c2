"""Dashboard queries that profile and summarize the accident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    count_if,
    expr,
    grouping,
    isnan,
    lit,
    when,
    year,
)

from milepost.operators.columns import aggregate_and_unpivot
from milepost.operators.counting import (
    counts_to_rates,
    severity_counts,
    sum_columns,
    top_n,
)
from milepost.sources.datasets import read_dataset
from milepost.workspace import Workspace

CUBE_TABLE = "severity_cube"
FILTERS = ("state", "start_year", "weather_condition")


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and its counts of null, NaN, empty and populated values."""
    row_count = F.count("*")
    zero = lit(0).cast("long")
    aggregations = {
        name: {
            "position": position,
            "data_type": dtype.removesuffix("_ntz"),
            "null_count": row_count - F.count(name),
            "nan_count": count_if(isnan(name)) if dtype == "double" else zero,
            "empty_count": count_if(col(name) == "") if dtype == "string" else zero,
            "row_count": row_count,
        }
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    }
    filled_count = expr("row_count - null_count - nan_count - empty_count")
    column_stats = aggregate_and_unpivot(df, "column_name", aggregations)
    return column_stats.withColumn("filled_count", filled_count).drop("row_count")


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, columns and distinct states in the accident table."""
    accidents = read_dataset(spark, data_dir, "accidents")
    return accidents.agg(
        F.count("*").alias("record_count"),
        lit(len(accidents.columns)).alias("column_count"),
        count_distinct("state").alias("state_count"),
    )


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column of the accident table with its data type and missing-value counts."""
    return describe_columns(read_dataset(spark, data_dir, "accidents"))


def dashboard_preview(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the earliest ``count`` accident records with all columns.

    The cutoff is computed from ``start_time`` alone, so the other 45 columns are read only for
    rows up to that time.
    """
    accidents = read_dataset(spark, data_dir, "accidents")
    earliest_times = accidents.select("start_time").orderBy("start_time").limit(count)
    cutoff_time = earliest_times.select(F.max("start_time")).scalar()
    candidates = accidents.filter(col("start_time") <= cutoff_time)
    return top_n(candidates, ["start_time", "id"], count)


def severity_cube(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Store and return a cube of counts and high-severity rates by state, year and weather.

    The data is pre-aggregated at the finest grain, so the cube's eightfold row expansion applies
    to the groups rather than to individual accidents.
    """
    accidents = read_dataset(spark, data_dir, "accidents")
    counts = severity_counts(
        accidents.withColumn("start_year", year("start_time")), *FILTERS
    )
    dimensions = concat_ws(",", *(when(grouping(name) == 0, name) for name in FILTERS))
    cube = counts.cube(*FILTERS).agg(
        dimensions.alias("chosen"), *sum_columns("accident_count", "high_count")
    )
    grouped_by = when(col("chosen") == "", "all").otherwise(col("chosen"))
    rates = counts_to_rates(
        cube.select(grouped_by.alias("grouped_by"), "*").drop("chosen")
    )
    return (workspace or Workspace.fresh(spark)).table(CUBE_TABLE).store(rates)
