"""RFC 4180 CSV with a header row: quotes are doubled and nothing else is escaped or trimmed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write CSV files with headers in parallel, overwriting any existing output."""
    df.write.options(**CSV_OPTIONS).csv(output_dir, mode="overwrite", lineSep="\n")


def write_single_csv(
    df: DataFrame, output_dir: str, order_by: Sequence[Column | str]
) -> None:
    """Write an aggregated result to ``output_dir`` as a single sorted CSV file with a header."""
    write_csv(df.repartition(1).sortWithinPartitions(*order_by), output_dir)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read ``write_csv`` output, matching columns by position. For raw input, see ``deliveries``.

    Quoted fields may span lines. Multiline CSV is not splittable, so one task reads each file.
    """
    return spark.read.options(**CSV_OPTIONS, **options).csv(
        path, schema=schema, multiLine=True
    )
