"""Streaming dashboard refresh from the live feed."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from milepost.concurrency import map_concurrently
from milepost.plans.warehouse.analyses import ANALYSES, HOURS, counts_by_hour
from milepost.plans.warehouse.corrections import QUARANTINE_FOLDER, upsert_messages
from milepost.plans.warehouse.loading import open_warehouse
from milepost.plans.warehouse.stage import in_common_form
from milepost.sources.datasets import read_dataset
from milepost.streaming.job import StreamJob
from milepost.workspace import Workspace

# Feed timestamps are already in local time, so no time zone conversion is needed.
LOCAL_HOURS = replace(HOURS, compute=partial(counts_by_hour, zone="UTC"))
LIVE_ANALYSES = tuple(
    LOCAL_HOURS if analysis is HOURS else analysis for analysis in ANALYSES
)


class RefreshDashboard(StreamJob):
    """Upserts each batch into the warehouse, then rebuilds and exports the seven analysis tables.

    An upsert rewrites every affected ``state`` partition, so use batch intervals of minutes or more.
    """

    name = "refresh_dashboard"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.workspace = workspace
        self.warehouse = open_warehouse(workspace)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_messages(
            self.warehouse, self.hold(batch_df), self.workspace.path(QUARANTINE_FOLDER)
        )
        self.publish()

    def publish(self) -> None:
        accidents_df = self.warehouse.read()
        workspace = self.workspace
        with self.warehouse.even_scans():
            map_concurrently(
                self.spark,
                lambda analysis: analysis.publish(accidents_df, workspace),
                LIVE_ANALYSES,
            )

    def result(self) -> DataFrame:
        tables = {
            analysis.name: self.workspace.table(f"{analysis.name}_out")
            for analysis in ANALYSES
        }
        if not all(table.exists() for table in tables.values()):
            self.publish()
        return in_common_form({name: table.read() for name, table in tables.items()})


def stream_refresh_dashboard(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Stream the feed into a warehouse seeded with ``accidents`` and return the final analyses."""
    job = RefreshDashboard(workspace or Workspace.fresh(spark))
    if not job.has_started():
        job.warehouse.load(read_dataset(spark, data_dir, "accidents"))
    return job.replay(read_dataset(spark, data_dir, "accident_feed"))
