"""Analyses of accident timing and duration.

Window functions here run over daily or monthly counts, so partition size is bounded by the date
range rather than the number of accidents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hour,
    isnotnull,
    month,
    trunc,
    unix_date,
    weekday,
    when,
    year,
    zeroifnull,
)

from milepost.functions import times
from milepost.functions.numbers import floor_div
from milepost.functions.text import is_one_of
from milepost.operators.counting import severity_counts, severity_rates
from milepost.operators.ordered import exact_percentiles, peak_overlap
from milepost.sources.datasets import read_dataset

CLEARANCE_PERCENTS = (50, 90, 99)

# A day is a spike if it has at least SPIKE_MINIMUM accidents and more than SPIKE_FACTOR times
# the daily mean of the preceding SPIKE_BASELINE_DAYS days.
SPIKE_MINIMUM = 5
SPIKE_FACTOR = 3
SPIKE_BASELINE_DAYS = 28


def _state_count_between(period: Column, start_offset: int, end_offset: int) -> Column:
    """Sum a state's accident counts over a range of periods relative to the current row."""
    window = (
        Window.partitionBy("state")
        .orderBy(period)
        .rangeBetween(start_offset, end_offset)
    )
    return zeroifnull(F.sum("accident_count").over(window))


def local_times_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert accident start times to UTC, giving null if the time zone isn't a known region."""
    start_time = col("start_time")
    timezone = when(
        is_one_of("timezone", times.get_region_timezones(spark)), col("timezone")
    )
    converted = read_dataset(spark, data_dir, "accidents").select(
        "id", start_time, times.to_utc(start_time, timezone).alias("start_utc")
    )
    return converted.withColumn(
        "offset_seconds", (start_time - col("start_utc")).cast("int")
    )


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accident counts and high-severity rates for all 168 hours of the week (Monday = 1)."""
    week_hour = (weekday("start_time") * 24 + hour("start_time")).alias("week_hour")
    rates = severity_rates(read_dataset(spark, data_dir, "accidents"), week_hour)
    all_hours = spark.range(7 * 24, numPartitions=1).toDF("week_hour")
    return all_hours.join(rates, "week_hour", "left").select(
        (floor_div(col("week_hour"), 24) + 1).cast("int").alias("weekday"),
        (col("week_hour") % 24).cast("int").alias("hour"),
        zeroifnull("accident_count").alias("accident_count"),
        "high_severity_pct",
    )


def monthly_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly accident counts by state, with year-ago and trailing 12-month counts."""
    accidents = read_dataset(spark, data_dir, "accidents").filter(isnotnull("state"))
    month_start = trunc(col("start_time").cast("date"), "month").alias("month_start")
    month_index = year("month_start") * 12 + month("month_start")
    monthly_rates = severity_rates(accidents, "state", month_start).withColumn(
        "month", month_index
    )
    return monthly_rates.withColumns(
        {
            "year_before_count": _state_count_between(col("month"), -12, -12),
            "trailing_year_count": _state_count_between(col("month"), -11, 0),
        }
    ).drop("month")


def daily_state_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a state's accident count spiked above its prior four-week baseline."""
    accidents = read_dataset(spark, data_dir, "accidents").filter(isnotnull("state"))
    daily_counts = severity_counts(
        accidents, "state", col("start_time").cast("date").alias("start_date")
    )
    prior_count = _state_count_between(
        unix_date("start_date"), -SPIKE_BASELINE_DAYS, -1
    )
    count = col("accident_count")
    exceeds_threshold = count * SPIKE_BASELINE_DAYS > col("prior_count") * SPIKE_FACTOR
    return daily_counts.withColumn("prior_count", prior_count).filter(
        (count >= SPIKE_MINIMUM) & exceeds_threshold
    )


def clearance_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact percentiles of clearance time in minutes by state and severity."""
    accidents = read_dataset(spark, data_dir, "accidents").filter(
        times.has_clearance_time()
    )
    durations = accidents.withColumn("duration", times.clearance_micros())
    summary = exact_percentiles(
        durations, ["state", "severity"], "duration", CLEARANCE_PERCENTS
    )
    stat_columns = ["mean", *(f"p{percentile}" for percentile in CLEARANCE_PERCENTS)]
    return summary.select(
        "state",
        "severity",
        col("row_count").alias("accident_count"),
        *((col(name) / times.MINUTE).alias(f"{name}_minutes") for name in stat_columns),
    )


def peak_open_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's peak number of concurrent accidents and when it was first reached."""
    accidents = read_dataset(spark, data_dir, "accidents")
    intervals = accidents.filter(isnotnull("city") & times.has_clearance_time())
    peaks = peak_overlap(intervals, ["city", "state"], "start_time", "end_time")
    return peaks.withColumnRenamed("row_count", "accident_count")
