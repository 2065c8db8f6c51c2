"""Live counts for the dashboard, updated incrementally from each batch's deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, lit

from milepost.functions import times
from milepost.functions.severity import has_valid_severity, is_high_severity
from milepost.operators.counting import sum_columns, with_percentage
from milepost.sources.datasets import read_dataset
from milepost.streaming.job import StreamJob
from milepost.streaming.state import (
    Fact,
    deduplicate_deliveries,
    stream_keyed_changes,
    with_delivery_counts,
)
from milepost.streaming.tables import MergedTable
from milepost.workspace import Workspace


def ratings(messages: DataFrame) -> DataFrame:
    """Select ``id`` and ``fact`` for messages with a non-null id and a valid severity.

    ``fact`` is an array of the arrival time in microseconds, the message id and the severity.
    """
    fact = array(times.to_micros(col("received_at")), "message_id", "severity")
    return messages.filter(isnotnull("id") & has_valid_severity()).select(
        "id", fact.alias("fact")
    )


class HourlyStateCounts(StreamJob):
    """Counts total, high-severity and late (by over a day) reports per state and start hour."""

    name = "hourly_state_counts"
    COUNTS = ("report_count", "high_count", "late_count")

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.counts = MergedTable(
            self.spark,
            f"{self.folder}/counts",
            "state string, hour_start timestamp_ntz, "
            "report_count bigint, high_count bigint, late_count bigint",
            lambda df: df.groupBy("state", "hour_start").agg(
                *sum_columns(*self.COUNTS)
            ),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        start_time = col("start_time")
        is_late = times.micros_between(start_time, col("received_at")) > times.DAY
        conditions = zip(
            self.COUNTS, (lit(True), is_high_severity().eqNullSafe(True), is_late)
        )
        reports_df = stream_df.dropna(subset=["state", "start_time"]).select(
            "message_id",
            "state",
            times.hour_start(start_time).alias("hour_start"),
            *(condition.cast("long").alias(name) for name, condition in conditions),
        )
        return with_delivery_counts(reports_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(
            batch_id, deduplicate_deliveries(self.hold(batch_df)).drop("message_id")
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class SeverityDistribution(StreamJob):
    """Counts accidents by latest severity. A revision moves the accident to its new severity."""

    name = "severity_distribution"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.counts = MergedTable(
            self.spark,
            f"{self.folder}/counts",
            "severity int, accident_count bigint",
            lambda df: df.groupBy("severity").agg(*sum_columns("accident_count")),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        changes_df = stream_keyed_changes(
            ratings(stream_df), ["id"], _keep_latest_message, _extract_severities
        )
        return changes_df.selectExpr(
            "int(result[0]) AS severity", "change AS accident_count"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_id, self.hold(self.counts.merge(batch_df)))

    def result(self) -> DataFrame:
        return with_percentage(self.counts.read().filter(col("accident_count") > 0))


def _keep_latest_message(_: tuple, messages: list[Fact]) -> list[Fact]:
    return messages[-1:]


def _extract_severities(_: tuple, messages: list[Fact]) -> list[Fact]:
    return [message[-1:] for message in messages]


def stream_hourly_state_counts(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Stream the feed and return the final report counts per state and hour."""
    job = HourlyStateCounts(workspace or Workspace.fresh(spark))
    return job.replay(read_dataset(spark, data_dir, "accident_feed"))


def stream_severity_distribution(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Stream the feed, applying its revisions, and return the final severity distribution."""
    job = SeverityDistribution(workspace or Workspace.fresh(spark))
    return job.replay(read_dataset(spark, data_dir, "accident_feed"))
