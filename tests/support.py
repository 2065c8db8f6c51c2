"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import csv
import math
import os
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.schema import (
    ACCIDENT_SCHEMA,
    COLUMNS,
    FEED_SCHEMA,
    BOOLEAN_COLUMNS,
    RAW_SCHEMA,
    TIMESTAMP_COLUMNS,
)

_ACCIDENT_ARROW_SCHEMA = to_arrow_schema(ACCIDENT_SCHEMA)
DATASET_SCHEMAS = {
    "accidents": _ACCIDENT_ARROW_SCHEMA,
    "accidents_raw": to_arrow_schema(RAW_SCHEMA),
    "accident_csv": pa.schema({"line_no": pa.int64(), "csv_text": pa.string()}),
    "accident_export": pa.schema(
        [
            field.with_type(pa.int64()) if field.name in TIMESTAMP_COLUMNS else field
            for field in _ACCIDENT_ARROW_SCHEMA
        ]
    ),
    "accident_feed": to_arrow_schema(FEED_SCHEMA),
    "model_predictions": pa.schema(
        {
            "row_no": "int64",
            "model_name": "string",
            "label": "float64",
            "prediction": "float64",
        }
    ),
}

START = datetime(2022, 5, 17, 8, 30)


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def make_accident(id: str | None, **overrides) -> dict:
    """Build a valid synthetic accident record, then apply ``overrides``."""
    defaults = {
        "id": id,
        "source": "camera",
        "severity": 2,
        "start_time": START,
        "start_lat": 40.0,
        "start_lng": -80.0,
        "city": "Easton",
        "state": "AA",
        "country": "XX",
        **dict.fromkeys(BOOLEAN_COLUMNS, False),
    }
    return {**dict.fromkeys(COLUMNS), **defaults, **overrides}


def make_raw_record(line_no: int, id: str | None, **overrides) -> dict:
    """Build a valid accident record with string values, then apply ``overrides``."""
    defaults = {
        name: None if value is None else str(value)
        for name, value in make_accident(id).items()
    }
    return {"line_no": line_no, **defaults, **overrides}


def make_csv_record(line_no: int, id: str, **overrides) -> dict:
    """Build a valid CSV record. ``overrides`` are inserted verbatim, without quoting."""
    record = make_raw_record(line_no, id, **overrides)
    return {
        "line_no": line_no,
        "csv_text": ",".join(record[name] or "" for name in COLUMNS),
    }


def make_message(
    message_id: int, id: str | None, received_at: datetime = START, **overrides
) -> dict:
    return {
        "message_id": message_id,
        "received_at": received_at,
        **make_accident(id, **overrides),
    }


def write_datasets(output_dir: Path, **datasets: Iterable[dict]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in datasets.items():
        table = pa.Table.from_pylist(list(rows), DATASET_SCHEMAS[name])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_raw_file(path: Path, records: Iterable[dict]) -> str:
    """Write a raw CSV file in the provider format: title-case header, no line numbers."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(name.title() for name in COLUMNS)
        writer.writerows([record[name] for name in COLUMNS] for record in records)
    return str(path)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_local_path(path: str) -> Path:
    return Path(urlparse(path).path)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect()
    for name in DATASET_SCHEMAS:
        if Path(data_dir, f"{name}.parquet").exists():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match in any order, within floating-point tolerance."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    columns = sorted(
        actual.column_names, key=lambda c: "double" in str(actual.schema.field(c).type)
    )

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(), key=lambda row: [_sort_key(row[c]) for c in columns]
        )

    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        diffs = {
            c: (row[c], expected_row[c])
            for c in columns
            if not _is_close(row[c], expected_row[c])
        }
        assert not diffs, f"{diffs} where {columns[0]} is {row[columns[0]]!r}"


def _sort_key(value) -> str:
    return f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of a small graph."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {id(c): c for c in components.values()}.values()
    }
