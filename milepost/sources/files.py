"""Hadoop file system helpers for paths on HDFS, object stores or local disk."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its scheme."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def find_first_existing_path(spark: SparkSession, description: str, *paths: str) -> str:
    """Return the first of ``paths`` that exists. ``description`` is used in the error message."""
    for path in paths:
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"No {description} at {' or '.join(paths)}")


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under ``path`` and their total size in bytes."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    summary = filesystem.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted subdirectory names of ``path``, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    entries = filesystem.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def move(spark: SparkSession, source: str, target: str) -> None:
    filesystem, source_path = get_filesystem_and_path(spark, source)
    if exists(spark, target) or not filesystem.rename(
        source_path, get_filesystem_and_path(spark, target)[1]
    ):
        raise OSError(f"Can't move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting it if it exists."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(filesystem.create(hadoop_path, True)) as stream:
        stream.write(text.encode("utf-8"))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")
