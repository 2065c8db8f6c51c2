"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's words are feature-hashed into a short vector. The vectors are projected onto the
corpus's principal components and sorted along a Hilbert curve. The documents' tokens are then
concatenated and split into sequences, so only the last sequence needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from milepost.llm.hilbert import hilbert_index
from milepost.llm.histogram_sort import histogram_sort, to_sort_key
from milepost.llm.runtime import (
    binary_array,
    binary_values,
    apply_text_udf,
    struct_array,
    sum_batches,
)
from milepost.llm.tokens import Encoder, SharedTokenizer
from milepost.llm.words import Words, segment_ids
from milepost.scratch import materialize

VECTOR_SIZE = 128
CURVE_BITS = 60


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack into ``capacity``-token sequences.

    Returns one row per document piece, with ``doc_id``, ``doc_tokens``, its ``start`` in the
    document, its ``length``, its ``sequence_id`` and its ``offset`` in that sequence. ``ids`` holds
    the token ids as little-endian uint16, or uint32 if the vocabulary requires it.

    A null or empty text encodes to just ``end_id``. Every row is packed, including those with a
    null or duplicate id. Ties on the Hilbert index are broken by id. Other columns are ignored.
    """
    if capacity < 1 or not 1 <= dimensions <= CURVE_BITS:
        raise ValueError(
            f"capacity must be positive, and dimensions from 1 to {CURVE_BITS}"
        )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    id_bytes = Encoder(tokenizer_json).dtype.itemsize
    if not 0 <= end_id < 256**id_bytes:
        raise ValueError(
            f"end_id must fit in {id_bytes} bytes, like the vocabulary's ids"
        )
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        SharedTokenizer(tokenizer_json)
    )
    encode = partial(_encode, tokenizer, end_id)
    encoded = apply_text_udf(
        docs, encode, "doc_tokens long, vector binary, ids binary", 2**21
    )
    tie_break = concat(to_sort_key(col("doc_id")), to_sort_key(xxhash64("text")))
    encoded_docs = docs.select(
        "doc_id", tie_break.alias("tie_break"), encoded.alias("encoded")
    )
    encoded_docs = materialize(encoded_docs.select("doc_id", "tie_break", "encoded.*"))

    sort_key = concat(
        to_sort_key(_hilbert_position(encoded_docs, dimensions)), "tie_break"
    )
    return _split_into_pieces(
        histogram_sort(encoded_docs, sort_key, col("doc_tokens")), capacity, id_bytes
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` padded to ``capacity`` and its piece offsets."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    id_bytes = F.max(F.length("ids") / col("length")).cast("int")
    padding = substring(lit(pad_id.to_bytes(4, "little")), 1, id_bytes)
    ids = aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return pieces.groupBy("sequence_id").agg(
        call_function("rpad", ids, id_bytes * capacity, padding).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def ids_checksum(ids: Column, length: Column) -> Column:
    """Return the CRC-32 of a piece's token ids as uint32, regardless of their stored width."""

    @arrow_udf("long")
    def checksum(pieces: pa.Array, lengths: pa.Array) -> pa.Array:
        checksums = []
        for piece, n_tokens in zip(pieces, lengths.to_pylist()):
            buffer = piece.as_buffer()
            token_ids = np.frombuffer(buffer, f"<u{len(buffer) // n_tokens}")
            checksums.append(zlib.crc32(token_ids.astype("<u4")))
        return pa.array(checksums, pa.int64())

    return checksum(ids, length)


def _encode(
    tokenizer: Broadcast[SharedTokenizer], end_id: int, texts: pa.Array
) -> pa.StructArray:
    words = Words.between_spaces(texts)
    hashes = words.hashes()
    bounds, ids = tokenizer.value.encoder.encode(texts, words, hashes)
    row_numbers = np.arange(len(bounds))
    return struct_array(
        doc_tokens=np.diff(bounds) + 1,
        vector=binary_array(
            row_numbers * VECTOR_SIZE, _hash_vectorize(words.bounds, hashes).ravel()
        ),
        ids=binary_array(bounds + row_numbers, np.insert(ids, bounds[1:], end_id)),
    )


def _hash_vectorize(bounds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return signed feature-hashed word counts, scaled to L2 norm 127 and quantized to int8."""
    flat_indices = segment_ids(bounds) * 2 * VECTOR_SIZE + (
        hashes.view(np.int64) & (2 * VECTOR_SIZE - 1)
    )
    counts = np.bincount(flat_indices, minlength=(len(bounds) - 1) * 2 * VECTOR_SIZE)
    signed_counts = (counts[0::2] - counts[1::2]).reshape(-1, VECTOR_SIZE)
    norms = np.maximum(np.linalg.norm(signed_counts, axis=1, keepdims=True), 1)
    return np.rint(127 * signed_counts / norms).astype(np.int8)


def _to_augmented_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack the vectors as matrix rows and append a column of ones."""
    values = binary_values(vectors, np.int8)[1].reshape(-1, VECTOR_SIZE)
    return np.column_stack([values, np.ones(len(values))])


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        matrix = _to_augmented_matrix(batch["vector"])
        yield (matrix.T @ matrix).ravel()


def _hilbert_position(df: DataFrame, dimensions: int) -> Column:
    """Fit PCA on the ``vector`` column and return the Hilbert index of each projected vector."""
    size = VECTOR_SIZE + 1
    moments = sum_batches(df.select("vector"), _compute_moments, size**2).reshape(
        size, size
    )
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    _, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    eigenvectors = eigenvectors[:, ::-1][:, :dimensions]

    # Integer weights keep the products exact, so a row gets the same sort key in every pass.
    projection = np.rint(2**20 * np.vstack([eigenvectors, -mean @ eigenvectors]))
    bits = min(CURVE_BITS // dimensions, 16)

    @arrow_udf("long")
    def curve_position(vectors: pa.Array) -> pa.Array:
        unit_coords = _to_augmented_matrix(vectors) @ projection / 2**29 + 0.5
        return pa.array(
            hilbert_index(np.clip(unit_coords * 2**bits, 0, 2**bits - 1), bits)
        )

    return curve_position("vector")


def _split_into_pieces(
    sorted_docs: DataFrame, capacity: int, id_bytes: int
) -> DataFrame:
    doc_start = col("shard_offset")
    sequence_id = col("sequence_id")
    doc_end = doc_start + col("doc_tokens")
    sequence_ids = sequence(
        *(call_function("div", pos, lit(capacity)) for pos in (doc_start, doc_end - 1))
    )
    piece_start = greatest(doc_start, sequence_id * capacity)
    start = piece_start - doc_start
    length = least(doc_end, (sequence_id + 1) * capacity) - piece_start
    ids = substring(
        "ids", (start * id_bytes + 1).cast("int"), (length * id_bytes).cast("int")
    )
    return sorted_docs.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        "doc_tokens",
        start.alias("start"),
        length.alias("length"),
        sequence_id,
        (piece_start - sequence_id * capacity).alias("offset"),
        ids.alias("ids"),
    )
