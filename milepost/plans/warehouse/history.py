"""Accident version history (SCD Type 2) for point-in-time queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    size,
    struct,
    when,
)

from milepost.operators import running
from milepost.schema import COLUMNS, FEED_ORDER
from milepost.scratch import materialize, scratch_scope
from milepost.sources.datasets import read_dataset
from milepost.workspace import Workspace

HISTORY_TABLE = "accident_versions"
VERSION_COLUMNS = (
    "version",
    "message_id",
    "valid_from",
    "valid_to",
    "is_current",
    "changed_columns",
)

# An id with more reports than this is treated as a skewed key and split across tasks.
MOST_REPORTS_IN_ONE_TASK = 20_000


def versions(accidents: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each accident's first report and every later change, with the ``VERSION_COLUMNS``.

    Stored accidents sort before all messages. Skewed ids are split across tasks, which takes
    several passes. All other ids use a window that needs only a single shuffle.
    """
    revisions = materialize(
        messages.filter(isnotnull("id")).dropDuplicates(["message_id"])
    )
    reports = revisions.unionByName(accidents, allowMissingColumns=True)
    counts = reports.groupBy(col("id").alias("crowded_id")).count()
    skewed_ids = broadcast(
        materialize(counts.filter(col("count") > MOST_REPORTS_IN_ONE_TASK))
    )
    is_skewed = col("id").eqNullSafe(col("crowded_id"))
    version_dfs = (
        _build_versions_with_window(reports.join(skewed_ids, is_skewed, "left_anti")),
        _build_versions_distributed(
            materialize(reports.join(skewed_ids, is_skewed, "left_semi"))
        ),
    )
    regular_versions, skewed_versions = (
        df.withColumn("is_current", isnull("valid_to")).select(
            *VERSION_COLUMNS, *COLUMNS
        )
        for df in version_dfs
    )
    return regular_versions.union(skewed_versions)


def _detect_changes(reports: DataFrame) -> DataFrame:
    """Keep first reports and those that differ from ``previous``, adding ``changed_columns``."""
    diff_exprs = ", ".join(
        f"if({name} <=> previous.{name}, NULL, '{name}')" for name in COLUMNS
    )
    changes = expr(f"if(previous IS NULL, array(), array_compact(array({diff_exprs})))")
    is_new_version = isnull("previous") | (size("changed_columns") > 0)
    return (
        reports.withColumn("changed_columns", changes)
        .filter(is_new_version)
        .drop("previous")
    )


def _build_versions_with_window(reports: DataFrame) -> DataFrame:
    window = Window.partitionBy("id").orderBy(*FEED_ORDER)
    # Lag each column separately; a lagged struct would be built first and shuffled alongside them.
    previous = struct(*(lag(name).over(window).alias(name) for name in COLUMNS))
    lagged = reports.withColumn(
        "previous", when(row_number().over(window) > 1, previous)
    )
    return _detect_changes(lagged).select(
        "*",
        row_number().over(window).alias("version"),
        col("received_at").alias("valid_from"),
        lead("received_at").over(window).alias("valid_to"),
    )


def _build_versions_distributed(reports: DataFrame) -> DataFrame:
    previous = running.running_max(struct(*FEED_ORDER, *COLUMNS))
    lagged = running.with_preceding_aggregates(
        reports, ["id"], FEED_ORDER, previous=previous
    )
    changes = running.with_preceding_aggregates(
        materialize(_detect_changes(lagged)),
        ["id"],
        FEED_ORDER,
        earlier=running.total(lit(1)),
    )
    changes = materialize(changes.withColumnRenamed("received_at", "valid_from"))
    end_times = changes.selectExpr(
        "id", "int(earlier) AS version", "valid_from AS valid_to"
    )
    versioned = changes.withColumn("version", (col("earlier") + 1).cast("int"))
    return versioned.join(end_times, ["id", "version"], "left")


def snapshot_as_of(history: DataFrame, moment: datetime | str) -> DataFrame:
    """Return the accidents as of a timezone-naive timestamp, such as ``2023-03-01``."""
    as_of = lit(str(moment)).cast("timestamp_ntz")
    has_started = isnull("valid_from") | (col("valid_from") <= as_of)
    not_expired = col("is_current") | (col("valid_to") > as_of)
    return history.filter(has_started & not_expired).select(*COLUMNS)


def accident_revision_history(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Store all accident versions and return each with its validity period and changed columns."""
    table = (workspace or Workspace.fresh(spark)).table(HISTORY_TABLE)
    accidents = read_dataset(spark, data_dir, "accidents")
    feed = read_dataset(spark, data_dir, "accident_feed")
    with scratch_scope(spark):
        history = table.store(versions(accidents, feed))
    return history.select("id", *VERSION_COLUMNS, "severity", "state", "end_time")
