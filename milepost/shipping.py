"""Distribute the library to executors, for the few jobs that run Python code on them."""

from __future__ import annotations

import io
import zipfile
from contextlib import closing
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from milepost.scratch import generate_unique_path
from milepost.sources import files

PACKAGE_DIR = Path(__file__).parent

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the zipped library once per SparkContext, so executors don't need it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(PACKAGE_DIR.parent)), source.read_bytes()
            )
    archive_uri = files.qualify_path(
        spark, f"{generate_unique_path(spark, 'library')}.zip"
    )
    filesystem, path = files.get_filesystem_and_path(spark, archive_uri)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(zip_buffer.getvalue())
    filesystem.deleteOnExit(path)
    spark.sparkContext.addPyFile(archive_uri)
    _shipped_contexts.add(spark.sparkContext)
