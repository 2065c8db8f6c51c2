"""Test sharding against a plain Python sort."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from milepost.llm.sharding import shard_by_bytes, write_shards
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tests.support import get_physical_plan


def shard_bytes(sharded_rows: list) -> Counter:
    """Return each shard's size in bytes, asserting that its slots and offsets are contiguous."""
    slots, sizes = Counter(), Counter()
    for row in sorted(sharded_rows, key=lambda row: row.slot):
        assert (row.slot, row.shard_offset) == (slots[row.shard], sizes[row.shard])
        assert row.size == len((row.text or "").encode()) + 1
        slots[row.shard] += 1
        sizes[row.shard] += row.size
    return sizes


def test_shards_are_balanced_despite_duplicate_texts(spark):
    rng = random.Random(9)
    rows = [
        (n, "copy " * 20 if n % 3 == 0 else f"{n}é" * rng.randrange(40))
        for n in range(-9, 3000)
    ]
    rows += EDGE_CASE_DOCUMENTS
    sharded_df = shard_by_bytes(documents(spark, rows), shards=5, tolerance=0.005)
    actual = sharded_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(rows) and {
        row["_key"] for row in actual
    } == {"extra"}
    sizes = shard_bytes(actual)
    assert [sizes[shard] for shard in range(5)] == pytest.approx(
        [sizes.total() / 5] * 5, rel=0.01
    )
    assert get_physical_plan(sharded_df.select("*")).count("Exchange") == 1


def test_shards_are_range_partitioned_by_custom_key(spark, tmp_path):
    texts = [
        "",
        "a",
        "a\x00",
        "é",
        *(f"https://long.example/common/path/{n}" for n in range(400)),
    ]
    sharded_df = shard_by_bytes(
        documents(spark, enumerate(texts)), 3, col("text"), tolerance=0
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    actual = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot").collect()
    )
    assert [row.text for row in actual] == sorted(texts)
    sizes = shard_bytes(actual)
    assert list(sizes.values()) == pytest.approx([sizes.total() / 3] * 3, abs=37)


@pytest.mark.parametrize(
    "rows", [[], [(1, "x" * 10**6), (2, None)]], ids=["empty", "one giant"]
)
def test_handles_fewer_documents_than_shards(spark, rows):
    actual = shard_by_bytes(documents(spark, rows), 8).collect()
    assert len(actual) == len(rows) and set(shard_bytes(actual)) <= set(range(8))
