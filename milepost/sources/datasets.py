"""Parquet input datasets for queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from milepost.sources import files

# The minimum Parquet input that justifies a task, and the maximum that Spark assigns to one.
MIN_BYTES_PER_TASK = 2**18
MAX_BYTES_PER_TASK = 2**27


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory.

    Row groups are not splittable, so a dataset of a few small files leaves most cores idle. Jobs
    with expensive per-row work set ``spread`` to repartition it. Large datasets are never shuffled.
    """
    path = dataset_path(data_dir, name)
    df = spark.read.parquet(path)
    if not spread:
        return df
    _, size = files.get_file_count_and_size(spark, path)
    num_tasks = min(spark.sparkContext.defaultParallelism, size // MIN_BYTES_PER_TASK)
    needs_repartition = (
        max(1, size // MAX_BYTES_PER_TASK) < num_tasks
        and _count_nonempty_partitions(df) * 2 <= num_tasks
    )
    return df.repartition(num_tasks) if needs_repartition else df


def _count_nonempty_partitions(df: DataFrame) -> int:
    """Count the scan partitions that contain rows, without reading any columns."""
    return len(df.select(spark_partition_id()).distinct().collect())
