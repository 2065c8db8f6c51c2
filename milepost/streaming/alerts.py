"""Alerts for dispatchers. Late messages update or retract any alerts that they invalidate."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, posexplode, when

from milepost.functions import times
from milepost.functions.numbers import floor_div
from milepost.functions.severity import HIGH_SEVERITY
from milepost.operators.columns import record
from milepost.operators.constraints import any_of
from milepost.operators.counting import sum_columns
from milepost.scratch import materialize
from milepost.sources.datasets import read_dataset
from milepost.streaming.counts import ratings
from milepost.streaming.job import StreamJob
from milepost.streaming.state import Fact, stream_keyed_changes
from milepost.streaming.tables import MergedTable
from milepost.workspace import Workspace

# Each accident's state has three levels: per second, per hour, and across all hours.
PERIODS = (times.SECOND, times.HOUR)

CITY_KEYS = ("city", "state")
BURST_GAP = times.HOUR
MIN_BURST_ACCIDENTS = 2
COUNTS = ("accident_count", "report_count")
NO_PREVIOUS_HOUR = -(2**62)
MAX_TIME_RANGES = 32


class SeverityEscalations(StreamJob):
    """Alerts when an accident's severity goes from low to high in consecutive messages.

    A late message can fall between any two others, so all must be kept in state, but one accident
    may have a very large number. State is therefore split into three levels. Each keeps only the
    first and last message of its child periods and detects escalations between consecutive periods.
    """

    name = "severity_escalations"
    ALERT = (
        "received_at",
        "message_id",
        "severity",
        "previous_message_id",
        "previous_severity",
    )

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.alerts = MergedTable(
            self.spark,
            f"{self.folder}/alerts",
            ", ".join(
                ["id string", *(f"{name} bigint" for name in (*self.ALERT, "change"))]
            ),
            lambda rows: rows.groupBy("id", *self.ALERT)
            .agg(*sum_columns("change"))
            .filter("change != 0"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        periods = array(
            *(floor_div(col("fact")[0], duration) for duration in PERIODS), lit(0)
        )
        facts_df = ratings(stream_df).select(
            "*", posexplode(periods).alias("level", "period")
        )
        changes_df = stream_keyed_changes(
            facts_df,
            ["id", "level", "period"],
            _first_and_last_per_period,
            _detect_escalations,
        )
        return changes_df.select(
            "id", *_unpack_array(col("result"), *self.ALERT), "change"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.upsert(batch_id, self.hold(batch_df))

    def result(self) -> DataFrame:
        return self.alerts.read().select(
            "message_id",
            "id",
            times.from_micros(col("received_at")).alias("received_at"),
            col("severity").cast("int"),
            "previous_message_id",
            col("previous_severity").cast("int"),
        )


def _unpack_array(array_col: Column, *names: str) -> list[Column]:
    return [array_col[index].alias(name) for index, name in enumerate(names)]


def _group_by_period(key: tuple, messages: list[Fact]) -> list[list[Fact]]:
    """Group messages by the key's child periods. At level 0, each message is its own group."""
    _, level, _ = key
    if level == 0:
        return [[message] for message in messages]
    by_period = groupby(messages, key=lambda message: message[0] // PERIODS[level - 1])
    return [list(group) for _, group in by_period]


def _first_and_last_per_period(key: tuple, messages: list[Fact]) -> list[Fact]:
    return sorted(
        {
            message
            for group in _group_by_period(key, messages)
            for message in (group[0], group[-1])
        }
    )


def _detect_escalations(key: tuple, messages: list[Fact]) -> Iterator[Fact]:
    for (*_, previous), (current, *_) in pairwise(_group_by_period(key, messages)):
        if previous[-1] < HIGH_SEVERITY <= current[-1]:
            yield *current, *previous[1:]


class CityBursts(StreamJob):
    """Sessionizes each city's reports into runs with at most an hour between start times.

    All reports in a clock hour belong to the same run. To count distinct accidents without storing
    their ids, each accident is counted once per hour it appears in, keyed by the previous hour it
    appeared in. It is new to a run if and only if that previous hour precedes the run. Each batch
    merges its hourly aggregates with the stored runs close to them in time and writes the delta.
    """

    name = "city_bursts"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        bigint_fields = (
            f"{name} bigint" for name in ("first", "last", "hour_before", *COUNTS)
        )
        schema = ", ".join(["city string, state string", *bigint_fields])
        self.runs = MergedTable(
            self.spark, f"{self.folder}/runs", schema, _apply_run_retractions
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        start_fact = array(times.to_micros(col("start_time"))).alias("fact")
        count_keys = array(
            record(is_report=True, message_id=col("message_id")),
            record(is_report=False, message_id=lit(0).cast("long")),
        )
        reports_df = stream_df.dropna(subset=["id", *CITY_KEYS, "start_time"])
        facts_df = reports_df.select(inline(count_keys), "id", *CITY_KEYS, start_fact)
        changes_df = stream_keyed_changes(
            facts_df, facts_df.columns[:-1], _first_per_hour, _with_previous_hour
        )
        result_cols = _unpack_array(col("result"), "start", "hour_before")
        return changes_df.select(*CITY_KEYS, "is_report", "change", *result_cols)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        change = col("change")
        is_report = col("is_report")
        hour = floor_div(col("start"), BURST_GAP).alias("hour")
        hourly_df = batch_df.groupBy(*CITY_KEYS, hour, "hour_before").agg(
            F.min("start").alias("first"),
            F.max("start").alias("last"),
            F.sum(when(is_report, 0).otherwise(change)).alias("accident_count"),
            F.sum(when(is_report, change).otherwise(0)).alias("report_count"),
        )
        hourly_df = self.hold(hourly_df.drop("hour"))
        if self.runs.holds(batch_id):
            return
        candidates_df = self.runs.unmerged().filter(_overlaps_time_ranges(hourly_df))
        candidates_df = materialize(
            _apply_run_retractions(
                candidates_df.join(
                    hourly_df.select(*CITY_KEYS).distinct(), list(CITY_KEYS), "semi"
                )
            )
        )
        retractions_df = candidates_df.withColumns(
            {name: -col(name) for name in COUNTS}
        )
        self.runs.upsert(
            batch_id,
            _merge_intervals(candidates_df.unionByName(hourly_df)).unionByName(
                retractions_df
            ),
        )

    def result(self) -> DataFrame:
        bounds = (
            times.from_micros(col(name)).alias(f"{name}_start")
            for name in ("first", "last")
        )
        runs_df = (
            self.runs.unmerged().groupBy(*CITY_KEYS, *bounds).agg(*sum_columns(*COUNTS))
        )
        return runs_df.filter(col("accident_count") >= MIN_BURST_ACCIDENTS)


def _first_per_hour(_: tuple, starts: list[Fact]) -> list[Fact]:
    return [
        next(group)
        for _, group in groupby(starts, key=lambda start: start[0] // BURST_GAP)
    ]


def _with_previous_hour(_: tuple, starts: list[Fact]) -> list[Fact]:
    previous_hours = [NO_PREVIOUS_HOUR, *(start // BURST_GAP for (start,) in starts)]
    return [(*start, hour) for start, hour in zip(starts, previous_hours)]


def _apply_run_retractions(rows: DataFrame) -> DataFrame:
    """Sum the deltas and drop retracted runs. Sorting enables Parquet data skipping by time."""
    net_df = rows.groupBy(*CITY_KEYS, "first", "last", "hour_before").agg(
        *sum_columns(*COUNTS)
    )
    return net_df.filter(
        any_of(col(name) != 0 for name in COUNTS)
    ).sortWithinPartitions("last")


def _overlaps_time_ranges(hourly_df: DataFrame) -> Column:
    """Build a filter of a few time ranges matching every run that can merge with ``hourly_df``."""
    days = hourly_df.select(floor_div(col("first"), times.DAY)).distinct().collect()
    days = sorted(day for (day,) in days)
    widest_gaps = sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[
        : MAX_TIME_RANGES - 1
    ]
    bounds = sorted(
        [*days[:1], *days[-1:], *(day for gap in widest_gaps for day in gap)]
    )
    overlap_conditions = (
        (col("last") >= first_day * times.DAY - BURST_GAP)
        & (col("first") <= (last_day + 1) * times.DAY + BURST_GAP)
        for first_day, last_day in zip(bounds[::2], bounds[1::2])
    )
    return any_of([lit(False), *overlap_conditions])


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Assign hourly aggregates and existing runs the bounds of the run that they merge into.

    The number of intervals per city is bounded by the calendar span of the batch's time ranges.
    """
    city_window = Window.partitionBy(*CITY_KEYS).orderBy("first")
    max_previous_end = F.max("last").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = coalesce(col("first") - max_previous_end > BURST_GAP, lit(True))
    return (
        intervals_df.withColumn("opening", when(is_new_run, col("first")))
        .withColumn("first", F.max("opening").over(city_window))
        .withColumn("last", F.max("last").over(Window.partitionBy(*CITY_KEYS, "first")))
        .filter(col("hour_before") < floor_div(col("first"), BURST_GAP))
        .drop("opening")
    )


def stream_severity_escalations(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Detect low-to-high severity escalations in the feed and return the final alerts."""
    job = SeverityEscalations(workspace or Workspace.fresh(spark))
    return job.replay(read_dataset(spark, data_dir, "accident_feed"))


def stream_city_bursts(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Detect bursts of two or more accidents per city in the feed and return the final bursts."""
    job = CityBursts(workspace or Workspace.fresh(spark))
    return job.replay(read_dataset(spark, data_dir, "accident_feed"))
