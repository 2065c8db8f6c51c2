"""Helpers for running this package's NumPy code on Arrow batches inside Spark tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, sha2, substring, unhex

from milepost.shipping import ship_library

# Process texts in slices of about this size to keep NumPy's temporary arrays small.
SLICE_BYTES = 2**19

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library, and limit Arrow batches to ``BATCH_BYTES`` unless the session has a limit.

    Transferring a batch to Python keeps several copies of it off-heap. With Spark's default limit,
    that costs hundreds of megabytes per task on long texts. Also releases memory that models from
    earlier steps used in the calling process.
    """
    release_memory()
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``slice_bytes``, never splitting a text. Nulls become empty strings."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64, dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1
    for start, end in pairwise([0, *split_indices, len(texts)]):
        yield texts[start:end].fill_null("")


def apply_text_udf(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a column that applies ``func`` to slices of ``docs.text`` in an Arrow UDF."""
    prepare_workers(docs.sparkSession)

    @arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    func(text_slice)
                    for text_slice in iter_text_slices(texts, slice_bytes)
                ]
            )
        release_memory()

    # Mark as nondeterministic, or the optimizer duplicates the call in every filter on its result.
    return text_udf.asNondeterministic()(col("text").cast("string"))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library available on the workers."""
    prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Workers are reused across tasks, so their allocators would otherwise retain it. NumPy allocates
    through libc, whose heap is not trimmed by Arrow's memory pools.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def sum_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``func`` yields for the batches of ``df``.

    Each task computes a partial sum, and Spark aggregates the partial sums by index.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(func(batches), np.zeros(size))
        yield pa.record_batch({"at": np.flatnonzero(total), "value": total[total != 0]})

    totals = (
        map_batches(df, sum_partition, "at long, value double")
        .groupBy("at")
        .sum("value")
    )
    indices, values = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(indices, values, size).astype(float)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def binary_array(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build a binary array whose element i is the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def binary_values(
    column: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``binary_array`` for a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return (bounds - bounds[0]) // values.itemsize, values


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once and add its fields as columns, replacing any with the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def text_digest() -> Column:
    """Return the first 16 bytes of the SHA-256 hash of ``text``, treating null as empty."""
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16)
