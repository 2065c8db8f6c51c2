"""Parquet streaming sinks with idempotent per-batch writes, so batches can be safely replayed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from milepost.sources import files


@dataclass(frozen=True)
class AppendTable:
    """Append-only table. Each batch writes its own partition, which is overwritten on replay."""

    spark: SparkSession
    folder: str
    schema: StructType
    partitioned_by: tuple[str, ...] = ()

    def append(self, batch_id: int, df: DataFrame) -> None:
        if self.partitioned_by:
            df = df.hint("rebalance", *self.partitioned_by)
        writer = df.withColumn("batch", lit(batch_id)).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, mode="overwrite", partitionBy=[*self.partitioned_by, "batch"]
        )

    def read(self) -> DataFrame:
        paths = [self.folder] if files.exists(self.spark, self.folder) else []
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(self.schema.names)
        )


@dataclass(frozen=True)
class MergedTable:
    """Merge-on-read table with upserts. ``merge`` reduces old and new rows to one per key.

    Rewriting the whole table would make each batch's cost proportional to the full history.
    Instead, data is stored in segments of 1, 2, 4, ... batches, one per set bit of the batch
    count. A new batch is compacted with the segments whose bits clear when the count increments.
    Both the rewrites per row and the segments per read are logarithmic in the batch count.

    ``announce`` is called with the live segments after every batch. Superseded segments written
    by this run are then deleted. A segment left by an earlier run is overwritten the next time
    one of its size is needed.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame]
    announce: Callable[[list[str]], None] | None = None
    _written: set[str] = field(default_factory=set, init=False)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Merge a batch into the table. Must be called for every batch, including empty ones."""
        previous_segments = self._segments(batch_id)
        live_segments = self._segments(batch_id + 1)
        superseded_segments = [
            segment for segment in previous_segments if segment not in live_segments
        ]
        if not self.holds(batch_id):
            merged_df = self.merge(self._scan(superseded_segments).unionByName(df))
            merged_df.write.parquet(live_segments[0], mode="overwrite")
            files.write_text(
                self.spark, f"{live_segments[0]}/_BATCHES", str(batch_id + 1)
            )
            self._written.add(live_segments[0])
        if self.announce:
            self.announce(live_segments)
        for segment in self._written.intersection(superseded_segments):
            filesystem, path = files.get_filesystem_and_path(self.spark, segment)
            filesystem.delete(path, True)
            self._written.remove(segment)

    def holds(self, batch_id: int) -> bool:
        return self._batches() > batch_id

    def unmerged(self) -> DataFrame:
        """Return the unmerged rows of the live segments, so callers can filter before merging."""
        return self._scan(self._segments(self._batches()))

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self.merge(self.unmerged())

    def _scan(self, segments: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*segments)

    def _segments(self, num_batches: int) -> list[str]:
        """Return the segment paths for ``num_batches``, named by size (e.g. 2 and 4 for six)."""
        sizes = (2**bit for bit in range(num_batches.bit_length()))
        return [f"{self.folder}/{size}" for size in sizes if num_batches & size]

    def _batches(self) -> int:
        """Return the committed batch count: the highest recorded by any complete segment."""
        segment_names = files.list_subfolders(self.spark, self.folder)
        marker_paths = (f"{self.folder}/{name}/_BATCHES" for name in segment_names)
        marker_texts = [
            files.read_text(self.spark, path)
            for path in marker_paths
            if files.exists(self.spark, path)
        ]
        return max((int(text) for text in marker_texts if text), default=0)
