"""Upserting new and revised reports from the feed into the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from milepost.functions.severity import has_valid_severity
from milepost.operators.constraints import has_overlong_code, has_missing_required
from milepost.operators.dedup import keep_last
from milepost.plans.warehouse.loading import open_warehouse
from milepost.schema import FEED_ORDER, WAREHOUSE_SCHEMA
from milepost.scratch import materialize
from milepost.sources import files
from milepost.sources.datasets import read_dataset
from milepost.sources.warehouse import Warehouse, has_state, states_in
from milepost.workspace import Workspace

QUARANTINE_FOLDER = "quarantine/corrections"


def is_valid_message() -> Column:
    """Check that a message meets the accident table's constraints and has a partition key."""
    is_overlong = has_overlong_code().eqNullSafe(True)
    return (
        ~has_missing_required() & has_valid_severity() & has_state() & ~is_overlong
    ).eqNullSafe(True)


def upsert_messages(
    warehouse: Warehouse, messages: DataFrame, quarantine_path: str
) -> DataFrame:
    """Upsert the latest valid message for each id into the warehouse.

    A message is skipped if a newer one was already merged, and only affected state partitions are
    rewritten. Invalid messages are deduplicated and appended to ``quarantine_path``. Merges are
    therefore idempotent and order-independent. Returns the ``outcome`` for each merged ``id``.
    """
    invalid_messages = messages.filter(~is_valid_message()).dropDuplicates(
        ["message_id"]
    )
    _append_new_messages(invalid_messages, quarantine_path)

    batch_latest = materialize(
        keep_last(messages.filter(is_valid_message()), ["id"], FEED_ORDER)
    )
    # Log messages before the rewrite, so a retry after a crash in between selects the same ones.
    message_log = _append_new_messages(
        batch_latest.select("id", *FEED_ORDER), f"{warehouse.table.location}_messages"
    )
    overall_latest = keep_last(
        message_log.join(batch_latest, "id", "left_semi"), ["id"], FEED_ORDER
    )
    current_messages = batch_latest.join(overall_latest, "message_id", "left_semi")
    upserts = materialize(current_messages.select(WAREHOUSE_SCHEMA.names))
    ids = upserts.select("id")
    existing = warehouse.read()
    replaced = materialize(
        existing.select("id", "state").join(ids, "id", "left_semi").distinct()
    )

    affected_states = states_in(upserts.select("state").union(replaced.select("state")))
    unchanged = existing.filter(col("state").isin(affected_states)).join(
        ids, "id", "left_anti"
    )
    warehouse.rewrite(affected_states, unchanged.unionByName(upserts))

    outcome = when(count("*") > 1, "updated").otherwise("inserted")
    return ids.union(replaced.select("id")).groupBy("id").agg(outcome.alias("outcome"))


def _append_new_messages(messages: DataFrame, path: str) -> DataFrame:
    """Append messages not already in the Parquet dataset at ``path`` and return all its rows."""
    reader = messages.sparkSession.read.schema(messages.schema)
    files.make_folder(messages.sparkSession, path)
    new_messages = messages.join(reader.parquet(path), "message_id", "left_anti")
    new_messages.write.parquet(path, mode="append")
    return reader.parquet(path)


def merge_feed_corrections(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load ``accidents``, upsert the feed, and return each warehouse row with its merge outcome."""
    workspace = workspace or Workspace.fresh(spark)
    warehouse = open_warehouse(workspace)
    warehouse.load(read_dataset(spark, data_dir, "accidents"))
    feed = read_dataset(spark, data_dir, "accident_feed")
    outcomes = upsert_messages(warehouse, feed, workspace.path(QUARANTINE_FOLDER))
    return warehouse.read().join(outcomes, "id", "left").fillna("kept", "outcome")
