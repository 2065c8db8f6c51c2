"""Base class for streaming jobs, with support for replaying a stored table as a stream."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from milepost.schema import FEED_SCHEMA
from milepost.scratch import materialize, scratch_scope
from milepost.sources import files
from milepost.workspace import Workspace

# Without a watermark state is unbounded, so keep it on disk. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

REPLAY_BATCHES = 3
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in a workspace's ``streams/<name>``."""

    name: str
    schema: StructType = FEED_SCHEMA
    arrival_order: str = "message_id"

    def __init__(self, workspace: Workspace):
        self.spark = workspace.spark
        self.folder = workspace.path("streams", self.name)
        self._checkpoint = f"{self.folder}/checkpoint"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any that use Spark's state store."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the output tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the output tables."""

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize micro-batch data and move it from the query's session to the job's.

        Spark disables adaptive execution in the query's session, so joins and writes are not
        rebalanced there.
        """
        return materialize(df, self.spark)

    def start(
        self,
        stream_df: DataFrame,
        state_partitions: int | None = None,
        **trigger: str | bool,
    ) -> StreamingQuery:
        """Start the query on any stream with the job's schema, or resume from the checkpoint.

        ``state_partitions`` can't change after the first start, so size it for the largest cluster
        that will run the job. It defaults to the session's number of shuffle partitions.
        """
        writer = self.prepare(stream_df).writeStream.foreachBatch(self._apply_and_tidy)
        writer = writer.outputMode("update").option(
            "checkpointLocation", self._checkpoint
        )
        with _override_state_settings(self.spark, state_partitions):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def follow(
        self, inbox: str, state_partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query on Parquet files that arrive in ``inbox`` or its subdirectories."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return self.start(reader.parquet(inbox), state_partitions, **trigger)

    def has_started(self) -> bool:
        return files.exists(self.spark, self._checkpoint)

    def replay(
        self,
        df: DataFrame,
        batches: int = REPLAY_BATCHES,
        state_partitions: int | None = None,
    ) -> DataFrame:
        """Replay a stored table through the job in arrival order and return the result.

        The table is staged once, with one directory per batch. Each batch is delivered by moving
        its directory, so an interrupted replay resumes with the remaining batches. A replay is
        bounded, so ``state_partitions`` defaults to the current cluster's default parallelism.
        """
        staging_dir = f"{self.folder}/outbox"
        inbox = f"{self.folder}/inbox"
        if not files.exists(self.spark, inbox):
            batched_df = _with_batch_number(
                df.select(self.schema.names), self.arrival_order, batches
            )
            batched_df.write.parquet(
                staging_dir, mode="overwrite", partitionBy="delivery"
            )
            files.make_folder(self.spark, inbox)
        pending_batches = [
            int(name.split("=")[1])
            for name in files.list_subfolders(self.spark, staging_dir)
        ]
        query = self.follow(
            inbox, state_partitions or self.spark.sparkContext.defaultParallelism
        )
        try:
            query.processAllAvailable()
            for batch_num in sorted(pending_batches):
                files.move(
                    self.spark,
                    f"{staging_dir}/delivery={batch_num}",
                    f"{inbox}/{batch_num}",
                )
                query.processAllAvailable()
        finally:
            query.stop()
        return self.result()

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, batch_id)


def _with_batch_number(df: DataFrame, order_col: str, batches: int) -> DataFrame:
    """Add a batch number that splits rows by ``order_col`` into roughly equal-sized batches."""
    quantiles = df.approxQuantile(
        order_col, [i / batches for i in range(1, batches)], 0.01
    )
    batch_num = sum(
        ((col(order_col) > quantile).cast("int") for quantile in quantiles), lit(0)
    )
    return df.withColumn("delivery", batch_num)


@contextmanager
def _override_state_settings(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily apply the state store and shuffle partition settings.

    A query copies the session's settings when it starts, so they can be restored immediately.
    """
    overrides = {
        key: spark.conf.get(key, None) or value for key, value in STATE_SETTINGS.items()
    }
    if partitions:
        overrides[SHUFFLE_PARTITIONS_KEY] = str(partitions)
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
