"""Directory-backed catalog tables. All are external, so dropping a table keeps its files."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from milepost.functions.text import sql_text


class RefreshMode(str, Enum):
    """Write behavior when the target table already exists."""

    IF_ABSENT = "if_absent"
    REPLACE = "replace"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {sql_text(location)}")


@dataclass(frozen=True)
class Table:
    """A catalog table with a qualified name and the location that ``store`` writes to."""

    spark: SparkSession
    name: str
    location: str

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def describe(self) -> list[str]:
        """Return one line per column with its name and data type."""
        return [f"{name} {dtype}" for name, dtype in self.read().dtypes]

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def store(
        self, df: DataFrame, refresh: RefreshMode = RefreshMode.REPLACE
    ) -> DataFrame:
        """Save ``df`` as Parquet according to ``refresh`` and return the table's contents."""
        if refresh == RefreshMode.REPLACE or not self.exists():
            self.drop()
            df.write.saveAsTable(self.name, "parquet", "overwrite", path=self.location)
        return self.read()

    def expose(
        self,
        path: str,
        file_format: str,
        schema: StructType | None = None,
        **options: str,
    ) -> DataFrame:
        """Drop the table and recreate it over the existing files in ``path``."""
        self.drop()
        return self.spark.catalog.createTable(
            self.name, path, file_format, schema, **options
        )

    def switch_to(self, path: str) -> None:
        """Atomically point the table at the files in ``path``."""
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {sql_text(path)}")
