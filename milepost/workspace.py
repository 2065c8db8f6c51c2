"""Output locations for a deployment: a root directory and a catalog database."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from milepost import scratch
from milepost.sources import catalog, csv_files, files

log = logging.getLogger(__name__)


class Workspace:
    """Shared output location. Jobs can read each other's outputs; a rerun overwrites its own."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"Not a valid database name: {database!r}")
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = database
        catalog.create_database(spark, database, self.path("tables"))

    @classmethod
    def fresh(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the shared directory, for runs that do not specify one."""
        return cls(
            spark, scratch.generate_unique_path(spark, "run"), f"milepost_{uuid4().hex}"
        )

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> catalog.Table:
        return catalog.Table(
            self.spark, f"`{self.database}`.`{name}`", self.path("tables", name)
        )

    def report_lines(self, name: str, lines: Sequence[str]) -> str:
        """Log ``lines``, write them to ``reports/<name>.txt``, and return the file's path."""
        path = self.path("reports", f"{name}.txt")
        text = "".join(f"{line}\n" for line in lines)
        files.write_text(self.spark, path, text)
        log.info("%s:\n%s", name, text.rstrip())
        return path

    def report_rows(
        self, name: str, summary_df: DataFrame, order_by: Sequence[Column | str]
    ) -> None:
        """Write a small summary table as a single CSV file in ``reports/<name>``."""
        report_dir = self.path("reports", name)
        csv_files.write_single_csv(summary_df, report_dir, order_by)
        log.info("%s: see %s", name, report_dir)
