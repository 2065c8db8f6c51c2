"""Arithmetic on wall-clock timestamps (``timestamp_ntz``), independent of the session time zone.

``unix_micros``, ``timestampdiff``, ``date_trunc`` and ``from_utc_timestamp`` first interpret these
timestamps in the session time zone, so they give wrong results around its DST transitions.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, convert_timezone, expr, lit, when

from milepost.functions.numbers import floor_div

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Inclusive bounds, in epoch milliseconds, of the years 1 to 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

# Time zone that exports use to convert wall-clock timestamps to instants.
EXPORT_ZONE = "Europe/Moscow"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(19, 6)") * SECOND).cast("long")


def to_micros(clock: Column) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    return micros_between(_epoch(), clock)


def from_micros(micros: Column) -> Column:
    return _epoch() + micros * expr("INTERVAL '0.000001' SECOND")


def hour_start(clock: Column) -> Column:
    return from_micros(floor_div(to_micros(clock), HOUR) * HOUR)


def to_utc(clock: Column, zone: Column | str) -> Column:
    """Convert local time in ``zone`` to UTC. DST gaps and overlaps use the earlier offset."""
    return convert_timezone(lit(zone), lit("UTC"), clock)


def from_utc(clock: Column, zone: Column | str) -> Column:
    return convert_timezone(lit("UTC"), lit(zone), clock)


def to_epoch_millis(clock: Column, zone: str) -> Column:
    """Convert local time in ``zone`` to epoch milliseconds, rounding down."""
    return floor_div(to_micros(to_utc(clock, zone)), 1000)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``; null outside the years 1 to 9999."""
    return from_micros(
        when(millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), millis) * 1000
    )


def clearance_micros() -> Column:
    """Return how long an accident blocked the road, in microseconds."""
    return micros_between(col("start_time"), col("end_time"))


def has_clearance_time() -> Column:
    return col("end_time") > col("start_time")


def get_region_timezones(spark: SparkSession) -> tuple[str, ...]:
    """Return ``UTC`` and the region-based (``Area/Location``) IANA zone IDs that Spark supports."""
    java = spark.sparkContext._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    region_ids = (
        zone_id
        for zone_id in zone_ids
        if "/" in zone_id and not zone_id.startswith("SystemV/")
    )
    return ("UTC", *sorted(region_ids))
