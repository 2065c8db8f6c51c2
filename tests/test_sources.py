from __future__ import annotations

import json
import math
from datetime import date
from types import SimpleNamespace

import pytest

from milepost import scratch
from milepost.concurrency import map_concurrently, run_concurrently
from milepost.sources.catalog import RefreshMode
from milepost.workspace import Workspace
from tests.support import to_local_path


def test_table_respects_refresh_mode_and_keeps_files_on_drop(spark, workspace):
    table = workspace.table("numbers")
    assert table.store(spark.range(1), RefreshMode.IF_ABSENT).count() == 1
    assert table.store(spark.range(2), RefreshMode.IF_ABSENT).count() == 1
    assert table.store(spark.range(3), RefreshMode.REPLACE).count() == 3
    assert table.describe() == ["id bigint"]
    table.drop()
    table.drop()
    assert not table.exists() and spark.read.parquet(table.location).count() == 3


def test_workspace_rejects_invalid_database_name(spark, tmp_path):
    with pytest.raises(ValueError, match="database name"):
        Workspace(spark, str(tmp_path), "a`b")


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    def get_storage_dir(df):
        return to_local_path(df.inputFiles()[0]).parent

    outer_dir = get_storage_dir(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        (inner_dir,) = run_concurrently(
            spark, lambda: get_storage_dir(scratch.materialize(spark.range(3)))
        )
        assert (
            inner_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and inner_dir.exists()
        )
    assert outer_dir.exists() and not inner_dir.exists()


def test_cluster_requires_shared_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_concurrent_jobs_preserve_order_and_propagate_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), range(5)) == list(
        range(5)
    )
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, range(3))
