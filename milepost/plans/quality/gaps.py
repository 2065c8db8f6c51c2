"""Imputation of missing weather readings and measurement of feed latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    nanvl,
    when,
)

from milepost.functions import times
from milepost.operators import running
from milepost.operators.columns import record
from milepost.operators.constraints import any_of
from milepost.operators.dedup import keep_first
from milepost.operators.ordered import exact_percentiles
from milepost.schema import FEED_ORDER, MEASURE_COLUMNS
from milepost.sources.datasets import read_dataset

WEATHER_MEASURES = tuple(name for name in MEASURE_COLUMNS if name != "distance_mi")
MAX_READING_AGE = 3 * times.HOUR
DELAY_PERCENTS = (50, 90, 99)


def find_fallback_readings(
    accidents: DataFrame, max_age_micros: int = MAX_READING_AGE
) -> DataFrame:
    """For null or NaN weather values, find the station's latest reading as of the accident's start.

    Readings come from all reports for the station, with timestamp ties resolved by the higher
    value. Readings older than ``max_age_micros`` are ignored. The as-of join unions gaps and
    readings into one timeline per station, so each gap matches at most one reading.
    """
    nan_to_null = {name: nanvl(name, lit(None)) for name in WEATHER_MEASURES}
    reports = accidents.filter(col("airport_code") != "").withColumns(nan_to_null)
    readings = (
        reports.filter(isnotnull("weather_timestamp"))
        .groupBy("airport_code", times.to_micros(col("weather_timestamp")).alias("at"))
        .agg(*(F.max(name).alias(name) for name in WEATHER_MEASURES))
    )
    gaps = reports.filter(any_of(map(isnull, WEATHER_MEASURES))).select(
        "airport_code",
        times.to_micros(col("start_time")).alias("at"),
        "id",
        *WEATHER_MEASURES,
    )

    def latest_reading(name: str) -> running.RunningAggregate:
        reading = record(at=col("at"), value=col(name))
        return running.running_max(when(isnull("id") & isnotnull(name), reading))

    # Readings have a null id, so they sort before gaps with the same timestamp.
    timeline = running.with_preceding_aggregates(
        gaps.unionByName(readings, allowMissingColumns=True),
        ["airport_code"],
        ["at", "id"],
        **{f"latest_{name}": latest_reading(name) for name in WEATHER_MEASURES},
    )
    candidates = [
        record(measure=n, own=col(n), found=col(f"latest_{n}"))
        for n in WEATHER_MEASURES
    ]
    age = col("at") - col("found.at")
    return (
        timeline.filter(isnotnull("id"))
        .select("id", "at", inline(array(*candidates)))
        .filter(isnull("own") & (age <= max_age_micros))
        .select(
            "id", "measure", "found.value", (age / times.MINUTE).alias("age_minutes")
        )
    )


def fill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent same-station readings to use instead of zero for missing weather values."""
    return find_fallback_readings(read_dataset(spark, data_dir, "accidents"))


def feed_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the minutes from accident start to first message, by provider.

    Accidents are excluded if their first message has a null start time or one after its receipt.
    """
    feed = read_dataset(spark, data_dir, "accident_feed").filter(isnotnull("id"))
    delay = times.micros_between(col("start_time"), col("received_at")).alias("delay")
    first_messages = keep_first(
        feed.select("id", *FEED_ORDER, "source", delay), ["id"], FEED_ORDER
    )
    delays = first_messages.filter(col("delay") >= 0)
    return exact_percentiles(delays, ["source"], "delay", DELAY_PERCENTS).select(
        "source",
        col("row_count").alias("accident_count"),
        *((col(f"p{n}") / times.MINUTE).alias(f"p{n}_minutes") for n in DELAY_PERCENTS),
    )
