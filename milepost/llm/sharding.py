"""Partition documents into shards of roughly equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, octet_length, xxhash64

from milepost.llm.histogram_sort import histogram_sort, to_sort_key
from milepost.llm.runtime import text_or_empty


def shard_by_bytes(
    docs: DataFrame, shards: int, key: Column | None = None, tolerance: float = 0.005
) -> DataFrame:
    """Add ``size``, ``shard``, ``slot`` and ``shard_offset`` (in bytes) to ``docs``.

    A document's size is its UTF-8 byte length plus one for a separator, so a null or empty text has
    size 1. Rows are range-partitioned by ``key``, a string or binary column. Each shard boundary
    deviates from an even split by at most ``tolerance`` times the shard size, or by half of the
    document that spans it. With few or very long documents, a shard may be empty.

    The default key is a hash of the text followed by the id. It interleaves sources and keeps
    identical texts adjacent, splitting them across shards only when needed for balance. Duplicate
    rows share a key and get consecutive slots; a null id sorts first. Other columns pass through.
    """
    if key is None:
        key = concat(to_sort_key(xxhash64(text_or_empty())), to_sort_key(col("doc_id")))
    size = octet_length(text_or_empty()).cast("long") + 1
    return histogram_sort(docs, key, size, shards, tolerance).withColumn("size", size)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``shard_by_bytes`` to a new Parquet directory, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
