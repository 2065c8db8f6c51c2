"""Reconciliation of the warehouse against the export, including rows that were not loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit, when, xxhash64

from milepost.plans.warehouse.loading import load_export_dataset, with_utc_times
from milepost.schema import COLUMNS
from milepost.sources.datasets import read_dataset
from milepost.sources.warehouse import has_state
from milepost.workspace import Workspace


def compare_by_state(export_df: DataFrame, warehouse_df: DataFrame) -> DataFrame:
    """Return ``export_rows``, ``warehouse_rows`` and a reconciliation ``status`` for each state.

    The status is ``no_state`` for rows without a state, which are never loaded, ``not_exported``
    for a state from an earlier load, and otherwise ``equal`` or ``differs``. Contents are compared
    by summing row hashes, which detects changed values without shuffling individual rows.
    """
    is_exported = col("exported")
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = (
        xxhash64(*COLUMNS, *map(isnull, COLUMNS)).cast("decimal(28, 0)").alias("digest")
    )
    export_hashes = with_utc_times(export_df).select(
        "state", row_hash, lit(True).alias("exported")
    )
    all_hashes = export_hashes.union(warehouse_df.select("state", row_hash, lit(False)))
    checksum_diff = F.sum(when(is_exported, col("digest")).otherwise(-col("digest")))
    status = (
        when(~has_state().eqNullSafe(True), "no_state")
        .when(~bool_or(is_exported), "not_exported")
        .when(checksum_diff == 0, "equal")
        .otherwise("differs")
    )
    return all_hashes.groupBy("state").agg(
        count_if(is_exported).alias("export_rows"),
        count_if(~is_exported).alias("warehouse_rows"),
        status.alias("status"),
    )


def reconcile_warehouse(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load the export, then reconcile it with the warehouse by state."""
    warehouse = load_export_dataset(workspace or Workspace.fresh(spark), data_dir)
    return compare_by_state(
        read_dataset(spark, data_dir, "accident_export"), warehouse.read()
    )
