"""Test that texts reach Python workers intact, in size-bounded batches."""

from __future__ import annotations

import mmap
from collections.abc import Iterator
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from milepost.llm.runtime import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    apply_text_udf,
    map_batches,
    prepare_workers,
    release_memory,
)

TEXTS, TEXT_BYTES = 200, 2**16


@pytest.fixture(autouse=True)
def no_limit_set(spark) -> Iterator[None]:
    spark.conf.unset(BATCH_BYTES_SETTING)
    yield
    spark.conf.unset(BATCH_BYTES_SETTING)


def make_text_df(spark, count: int, size: int) -> DataFrame:
    return spark.range(count, numPartitions=1).selectExpr(
        f"rpad(string(id), {size}, 'x') AS text"
    )


def test_map_batches_limits_batch_size(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [len(batch) * TEXT_BYTES]})

    sizes_df = map_batches(
        make_text_df(spark, TEXTS, TEXT_BYTES), measure_batch_sizes, "size long"
    )
    sizes = [size for size, in sizes_df.collect()]
    assert sum(sizes) == TEXTS * TEXT_BYTES and max(sizes) <= BATCH_BYTES + TEXT_BYTES


def test_text_udf_limits_batch_size(spark):
    docs_df = make_text_df(spark, TEXTS, TEXT_BYTES)
    count_col = apply_text_udf(
        docs_df, lambda texts: pa.repeat(len(texts), len(texts)), "long", 2**30
    )
    counts = [count for count, in docs_df.select(count_col).collect()]
    assert len(counts) == TEXTS and max(counts) * TEXT_BYTES <= BATCH_BYTES + TEXT_BYTES


def test_text_exceeding_batch_limit_is_not_split(spark):
    docs_df = make_text_df(spark, 2, BATCH_BYTES + 1)
    size_col = apply_text_udf(
        docs_df, lambda texts: pc.binary_length(texts).cast(pa.int64()), "long"
    )
    assert [size for size, in docs_df.select(size_col).collect()] == [
        BATCH_BYTES + 1
    ] * 2


def test_prepare_workers_preserves_configured_batch_limit(spark):
    spark.conf.set(BATCH_BYTES_SETTING, "32MB")
    prepare_workers(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "32MB"


def megabytes_kept() -> float:
    """Return the excess RSS in MB after allocating 200 MB of small arrays and keeping 1 in 50."""

    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    baseline_rss = get_rss_bytes()
    live_arrays = [np.ones(2**13) for _ in range(3200)][49::50]
    release_memory()
    return (
        get_rss_bytes() - baseline_rss - sum(array.nbytes for array in live_arrays)
    ) / 2**20


def test_release_memory_returns_freed_memory_to_os():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert pool.submit(megabytes_kept).result() < 40
