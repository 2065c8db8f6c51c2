"""Streaming ingestion jobs that clean, validate or upsert accident reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.types import StructField, StructType

from milepost.concurrency import run_concurrently
from milepost.functions.geo import has_valid_start_coordinates
from milepost.functions.severity import has_valid_severity
from milepost.operators import constraints
from milepost.operators.dedup import keep_last
from milepost.plans.ingest.cleaning import has_usable_coordinates, id_key, tidy
from milepost.schema import (
    FEED_ORDER,
    FEED_SCHEMA,
    BOOLEAN,
    BOOLEAN_COLUMNS,
    RAW_SCHEMA,
    STRING,
)
from milepost.sources.datasets import read_dataset
from milepost.sources.warehouse import has_state
from milepost.streaming.job import StreamJob
from milepost.streaming.state import (
    deduplicate_deliveries,
    split_rows_and_state,
    with_delivery_counts,
    with_running_state,
)
from milepost.streaming.tables import AppendTable, MergedTable
from milepost.workspace import Workspace

ACCEPTED = "accepted"
CLEAN_SCHEMA = StructType(
    [
        StructField(f.name, BOOLEAN) if f.name in BOOLEAN_COLUMNS else f
        for f in RAW_SCHEMA
    ]
)
QUARANTINE_SCHEMA = StructType([*FEED_SCHEMA, StructField("verdict", STRING)])


def newest_per_id(messages: DataFrame) -> DataFrame:
    return keep_last(messages, ["id"], FEED_ORDER)


def verdict() -> Column:
    """Return the first accident table constraint that a message violates, or ``accepted``."""
    rules = {
        "missing_required": constraints.has_missing_required(),
        "severity_range": ~has_valid_severity(),
        "bad_coordinates": ~has_valid_start_coordinates(),
        "too_long": constraints.has_overlong_code(),
        "no_state": isnull("state") | ~has_state(),
    }
    return constraints.first_violated_rule(rules).otherwise(ACCEPTED)


class CleanRaw(StreamJob):
    """Applies the batch job's cleaning rules to raw records that arrive in ``line_no`` order."""

    name = "clean_raw"
    schema = RAW_SCHEMA
    arrival_order = "line_no"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.clean = AppendTable(self.spark, f"{self.folder}/clean", CLEAN_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_running_state(
            stream_df.select("*", id_key()), "key", F.min("line_no")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df, state_df = split_rows_and_state(self.hold(batch_df), "key")
        deduped_df = records_df.join(
            state_df.toDF("key", "line_no"), ["line_no", "key"], "left_semi"
        )
        valid_df = deduped_df.filter(has_usable_coordinates()).select(RAW_SCHEMA.names)
        self.clean.append(batch_id, tidy(valid_df))

    def result(self) -> DataFrame:
        return self.clean.read()


class ValidatedAppend(StreamJob):
    """Appends each message exactly once, to a table partitioned by ``state`` or to quarantine."""

    name = "validated_append"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.accepted = AppendTable(
            self.spark, f"{self.folder}/accepted", FEED_SCHEMA, ("state",)
        )
        self.quarantine = AppendTable(
            self.spark, f"{self.folder}/quarantine", QUARANTINE_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_delivery_counts(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = self.hold(
            deduplicate_deliveries(self.hold(batch_df)).withColumn("verdict", verdict())
        )
        is_valid = col("verdict") == ACCEPTED
        run_concurrently(
            self.spark,
            lambda: self.accepted.append(
                batch_id, validated_df.filter(is_valid).drop("verdict")
            ),
            lambda: self.quarantine.append(batch_id, validated_df.filter(~is_valid)),
        )

    def result(self) -> DataFrame:
        accepted_df = self.accepted.read().withColumn("verdict", lit(ACCEPTED))
        return accepted_df.unionByName(self.quarantine.read()).select(
            "message_id", "id", "verdict"
        )


class LatestReports(StreamJob):
    """Keeps each accident's latest message. Deduplicating by feed order needs no streaming state.

    The ``latest_reports`` view in the workspace's database is refreshed after every batch.
    """

    name = "latest_reports"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.view = workspace.table(self.name)
        table_dir = f"{self.folder}/latest"
        self.latest = MergedTable(
            self.spark, table_dir, FEED_SCHEMA, newest_per_id, self._expose
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.upsert(batch_id, batch_df.filter(isnotnull("id")))

    def result(self) -> DataFrame:
        return self.latest.read()

    def _expose(self, segment_paths: list[str]) -> None:
        scans = (
            f"SELECT * FROM parquet.`{path.replace('`', '``')}`"
            for path in segment_paths
        )
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self.view.name} AS
            SELECT newest.* FROM (
                SELECT max_by(struct(*), struct({", ".join(FEED_ORDER)})) AS newest
                FROM ({" UNION ALL ".join(scans)})
                GROUP BY id
            )
            """)


def stream_clean_raw(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Clean the raw records as a stream and return the final cleaned table."""
    job = CleanRaw(workspace or Workspace.fresh(spark))
    return job.replay(read_dataset(spark, data_dir, "accidents_raw"))


def stream_validated_append(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Validate and append the feed as a stream and return each message's validation result."""
    job = ValidatedAppend(workspace or Workspace.fresh(spark))
    return job.replay(read_dataset(spark, data_dir, "accident_feed"))


def stream_upsert_accidents(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert the feed by id as a stream and return the latest report for each accident."""
    job = LatestReports(workspace or Workspace.fresh(spark))
    return job.replay(read_dataset(spark, data_dir, "accident_feed"))
