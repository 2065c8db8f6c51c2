"""Read and write indexed web archives (WARC).

An archive is a folder of ``.warc.gz`` files with a Parquet index of their records. Readers select
index rows and fetch only those byte ranges, coalescing nearby ranges into one read. The folder can
be on any file system accessible to both Spark and PyArrow, such as HDFS, S3 or a shared mount.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from math import ceil
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, unhex, when

from milepost.llm.lookup import lookup_join
from milepost.llm.runtime import map_batches, text_or_empty
from milepost.llm.warc_records import Record, decode, encode
from milepost.scratch import materialize, scratch_scope
from milepost.sources import files

INDEX_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "file string, offset long, length long"
)
RECORD_SCHEMA = (
    "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary, url string"
)
ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
BYTES_PER_READ = 2**21
BYTES_PER_TASK = 2**26


class IndexEntry(NamedTuple):
    """The index columns needed to read a record."""

    file: str
    offset: int
    length: int
    payload_digest: str
    url: str | None


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per page to a new archive in ``folder``, and return its index.

    The payload is the UTF-8 encoded html, or empty if it is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a response record and
    the others get revisit records. Duplicates of that row are also responses, as are pages with a
    null id whose payload matches no page with an id. A null url stays null in the index. Other
    columns are ignored.

    Each task attempt writes a uniquely named file, and the index lists only files from successful
    attempts, so a lost executor cannot cause duplicate or truncated records.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds an archive")
    files.make_folder(spark, folder)
    timestamp = (
        f"{(date or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    write_partition = partial(
        _write_file, files.qualify_path(spark, folder), timestamp, compression_level
    )
    with scratch_scope(spark):
        records = _with_revisit_refs(pages, min_revisit_bytes)
        map_batches(records, write_partition, INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file``, ``offset``, ``length``, ``url``, digest and type of every record."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(index_rows: DataFrame, folder: str, max_gap: int = 2**16) -> DataFrame:
    """Fetch the record for each of ``index_rows``, which are selected from the archive's index.

    Ranges at most ``max_gap`` bytes apart are coalesced. A corrupt record or a digest mismatch with
    the index fails the job. Revisit records have a null payload; see ``read_pages``.
    """
    spark = index_rows.sparkSession
    entries = index_rows.select(*IndexEntry._fields)
    total_bytes = entries.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, ceil(total_bytes / BYTES_PER_TASK)
    )
    sort_cols = ["file", "offset"]
    sorted_entries = entries.repartitionByRange(
        n_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return map_batches(
        sorted_entries,
        partial(_read_partition, files.qualify_path(spark, folder), max_gap),
        RECORD_SCHEMA,
    )


def read_pages(index_rows: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for ``index_rows``, fetching each payload once."""
    responses = read_index(index_rows.sparkSession, folder).filter(
        "record_type = 'response'"
    )
    to_fetch = responses.dropDuplicates(["payload_digest"]).join(
        index_rows.select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    payloads = materialize(
        read_records(to_fetch, folder).select("payload_digest", "payload")
    )
    pages = lookup_join(index_rows, col("payload_digest"), payloads, "response")
    return pages.select(
        "page_id", "url", col("response.payload").cast("string").alias("html")
    )


def _with_revisit_refs(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    page_id = col("page_id").cast("long")
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(page_id, col("url").cast("string"), payload.alias("payload"))
    content_hash = when(
        F.length("payload") >= min_revisit_bytes, unhex(sha2("payload", 256))
    )
    originals = materialize(
        pages.groupBy(content_hash.alias("content"))
        .agg(F.min("page_id").alias("page_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    original_id = col("original.page_id")
    refers_to = when(~original_id.eqNullSafe(page_id), original_id).alias("refers_to")
    return lookup_join(pages, content_hash, originals, "original").select(
        *pages.columns, refers_to
    )


def _write_file(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch = next(batches, None)
    if batch is None:
        return
    filesystem, path = _resolve_filesystem(folder)
    filename, offset = f"{uuid4().hex}.warc.gz", 0
    with filesystem.open_output_stream(
        f"{path}/{filename}", None, BYTES_PER_READ
    ) as stream:
        while batch is not None:
            entries = []
            for page_id, url, payload, refers_to in _iter_rows(batch):
                record = Record.of(page_id, payload, refers_to)
                length = stream.write(encode(record, url, date, level))
                metadata = (
                    page_id,
                    url,
                    record.record_type,
                    refers_to,
                    record.payload_digest,
                )
                entries.append((*metadata, filename, offset, length))
                offset += length
            yield _to_record_batch(entries, INDEX_SCHEMA)
            batch = next(batches, None)


def _read_partition(
    folder: str, max_gap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    entries = (IndexEntry(*row) for batch in batches for row in _iter_rows(batch))
    for filename, file_entries in groupby(entries, key=lambda entry: entry.file):
        with filesystem.open_input_file(f"{path}/{filename}") as file:
            for group in coalesce_ranges(file_entries, max_gap):
                start, end = group[0].offset, group[-1].offset + group[-1].length
                content = memoryview(file.read_at(end - start, start))
                records = [
                    _parse_and_validate_record(entry, content[entry.offset - start :])
                    for entry in group
                ]
                yield _to_record_batch(records, RECORD_SCHEMA)


def coalesce_ranges(
    entries: Iterable[IndexEntry], max_gap: int
) -> Iterator[list[IndexEntry]]:
    """Group one file's entries, sorted by offset, so each group can be fetched in one read."""
    group: list[IndexEntry] = []
    for entry in entries:
        if group and (
            entry.offset - group[-1].offset - group[-1].length > max_gap
            or entry.offset + entry.length - group[0].offset > BYTES_PER_READ
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _parse_and_validate_record(entry: IndexEntry, content: memoryview) -> tuple:
    location = f"{entry.file} at byte {entry.offset}"
    try:
        record = decode(content[: entry.length])
    except (zlib.error, KeyError, ValueError) as error:
        raise ValueError(f"Damaged record in {location}") from error
    if record.payload_digest != entry.payload_digest:
        raise ValueError(f"The record in {location} doesn't have the indexed digest")
    return *record, entry.url


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the file system and path, mapping Hadoop's ``s3a`` scheme to PyArrow's ``s3``."""
    return FileSystem.from_uri(quote(folder, safe=":/@").replace("s3a://", "s3://", 1))


def _iter_rows(batch: pa.RecordBatch, chunk_size: int = 256) -> Iterator[tuple]:
    for start in range(0, len(batch), chunk_size):
        yield from zip(
            *(column.to_pylist() for column in batch.slice(start, chunk_size).columns)
        )


def _to_record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))
