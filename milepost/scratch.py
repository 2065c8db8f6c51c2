"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from milepost.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.+\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="milepost-"))
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/milepost/{prefix}-{uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty scratch directory under the shared directory and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    scratch_dir = generate_unique_path(spark, "step")
    files.make_folder(spark, scratch_dir)
    scoped_dirs = _scoped_scratch_dirs.get()
    if scoped_dirs is None:
        filesystem, path = files.get_filesystem_and_path(spark, scratch_dir)
        filesystem.deleteOnExit(path)
    else:
        scoped_dirs.append(scratch_dir)
    return scratch_dir


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet in a scratch directory and read it back, so it is computed once.

    This truncates lineage like a checkpoint. It also enables downstream column pruning and gives
    the optimizer an accurate size for choosing between a broadcast and a shuffle join. The result
    is bound to ``target_session``, which defaults to the session of ``df``.
    """
    scratch_dir = create_scratch_dir(df.sparkSession)
    df.write.parquet(scratch_dir, mode="append")
    return (
        (target_session or df.sparkSession).read.schema(df.schema).parquet(scratch_dir)
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    scratch_dir = create_scratch_dir(spark)
    with scratch_scope(spark):
        df = compute()
        df.write.parquet(scratch_dir, mode="append")
    return spark.read.schema(df.schema).parquet(scratch_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving partitions and their row order."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created within the block when it exits."""
    scoped_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scoped_dirs:
            filesystem, path = files.get_filesystem_and_path(spark, scratch_dir)
            filesystem.delete(path, True)
