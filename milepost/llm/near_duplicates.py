"""Near-duplicate document detection with MinHash LSH.

1. Deduplicate identical texts, leaving one MinHash signature per distinct text.
2. Compare texts that share an LSH band batch by batch, pruning a pair as soon as the posterior
   rules out the similarity threshold. The remaining pairs form candidate groups.
3. Fetch full shingle sets only for members of candidate groups, and use them to verify each
   candidate pair that would merge two components.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from milepost.llm.linking import (
    PairPredicate,
    connected_components,
    find_spanning_edges,
)
from milepost.llm.lookup import lookup_join
from milepost.llm.minhash import MinHashConfig
from milepost.llm.runtime import (
    binary_array,
    binary_values,
    apply_text_udf,
    unique_column_name,
    struct_array,
    text_digest,
    iter_text_slices,
)
from milepost.scratch import materialize, materialize_result

# Sized so that a task processes a block in a few seconds when no pairs can be skipped.
BLOCK_ROWS = 2**12
BLOCK_BYTES = 2**22


def find_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component of near duplicates, and
    the row with that id is kept. Null texts and texts without words are never matched. Neither are
    rows with a null id, which are kept with a null component. Duplicate rows get identical results,
    and rows that share only an id are evaluated independently. Other columns are ignored.
    ``block_rows`` does not affect the result.
    """
    sketches = _compute_sketches(docs, similarity)
    build_groups = partial(
        _find_duplicate_groups, docs, sketches, similarity, block_rows
    )
    groups = materialize_result(docs.sparkSession, build_groups).select(
        "digest", "component_id"
    )
    component_id = coalesce("group.component_id", "doc_id")
    return lookup_join(
        sketches.drop("signature"), col("digest"), groups, "group"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns.

    Exactly one row per group is retained, even if the smallest id is duplicated.
    """
    groups = materialize_result(
        docs.sparkSession,
        lambda: _find_duplicate_groups(
            docs, _compute_sketches(docs, similarity), similarity, BLOCK_ROWS
        ),
    )
    group_col = unique_column_name(docs, "group")
    group, doc_id = col(group_col), col("doc_id")
    joined = lookup_join(
        docs, when(doc_id.isNotNull(), text_digest()), groups, group_col
    )
    is_canonical = group["is_first"] & (doc_id == group["component_id"])
    unique_rows = joined.filter(group.isNull() | (is_canonical & ~group["has_copies"]))
    return unique_rows.union(
        joined.filter(is_canonical & group["has_copies"]).dropDuplicates([group_col])
    ).drop(group_col)


def _compute_sketches(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Compute each row's MinHash sketch. ``digest`` is null for rows that cannot be matched."""
    sketch = apply_text_udf(
        docs, partial(_sketch_batch, similarity), "n_shingles long, signature binary"
    )
    sketches = docs.select(
        "doc_id", text_digest().alias("digest"), sketch.alias("sketch")
    )
    is_matchable = col("doc_id").isNotNull() & (col("sketch.n_shingles") > 0)
    digest = when(is_matchable, col("digest")).alias("digest")
    return materialize(sketches.select("doc_id", digest, "sketch.*"))


def _find_duplicate_groups(
    docs: DataFrame, sketches: DataFrame, similarity: MinHashConfig, block_rows: int
) -> DataFrame:
    """Return the ``component_id`` of each ``digest`` that has an exact or near duplicate.

    ``is_first`` marks the component's canonical text, and ``has_copies`` marks exact duplicates.
    """
    texts = _deduplicate_texts(sketches)
    candidate_groups = _find_candidate_groups(texts, similarity, block_rows)
    candidates = _join_texts(
        docs, lookup_join(texts, col("node"), candidate_groups, "family")
    )

    load = greatest(lit(1 / block_rows), octet_length("text") / BLOCK_BYTES).alias(
        "load"
    )
    members = candidates.select("group", "node", load)
    payloads = candidates.select("node", col("text").alias("payload"))
    edges = find_spanning_edges(
        members, payloads, partial(_make_exact_predicate, similarity)
    )
    joined = lookup_join(candidates, col("node"), connected_components(edges), "linked")
    joined = joined.select("doc_id", "digest", "linked.component").dropna()
    canonical = joined.groupBy("component").agg(
        F.min(struct("doc_id", "digest")).alias("first")
    )
    near_duplicates = joined.join(canonical, "component").selectExpr(
        "digest", "first", "false AS has_copies"
    )
    exact_duplicates = texts.filter("has_copies").select(
        "digest", struct("doc_id", "digest"), "has_copies"
    )
    return (
        near_duplicates.union(exact_duplicates)
        .groupBy("digest")
        .agg(
            F.min("first")["doc_id"].alias("component_id"),
            (F.min("first")["digest"] == col("digest")).alias("is_first"),
            bool_or("has_copies").alias("has_copies"),
        )
    )


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct text, with its smallest ``doc_id`` and ``has_copies``."""
    by_text = sketches.filter(isnotnull("digest")).groupBy("digest", "signature")
    texts = by_text.agg(
        F.min("doc_id").alias("doc_id"), (count("*") > 1).alias("has_copies")
    )
    return materialize(texts.withColumn("node", monotonically_increasing_id()))


def _find_candidate_groups(
    texts: DataFrame, similarity: MinHashConfig, block_rows: int
) -> DataFrame:
    """Return the ``group`` of each ``node`` in an LSH candidate pair that was not pruned."""
    band_width = similarity.band_rows
    band_starts = explode(
        sequence(lit(1), lit(similarity.bands * band_width), lit(band_width))
    )
    buckets = texts.select("node", "signature", band_starts.alias("start")).select(
        xxhash64("start", substring("signature", col("start"), band_width)).alias(
            "group"
        ),
        "node",
        lit(1 / block_rows).alias("load"),
    )
    signatures = texts.select("node", col("signature").alias("payload"))
    edges = find_spanning_edges(
        buckets, signatures, partial(_make_sequential_predicate, similarity)
    )
    return connected_components(edges).toDF("node", "group")


def _join_texts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the rows of ``texts`` in a candidate group (``family``), joined to their ``text``."""
    candidates = texts.filter(isnotnull("family"))
    lookup = materialize(candidates.select("digest", "doc_id", "node", "family.group"))
    joined = lookup_join(docs.select("doc_id", "text"), text_digest(), lookup, "wanted")
    return materialize(
        joined.filter("doc_id = wanted.doc_id").select("wanted.*", "text").distinct()
    )


def _sketch_batch(similarity: MinHashConfig, texts: pa.Array) -> pa.StructArray:
    bounds, shingles = similarity.shingles(texts)
    signatures = similarity.signatures(bounds, shingles)
    return struct_array(
        n_shingles=np.diff(bounds),
        signature=binary_array(
            np.arange(len(bounds)) * signatures.shape[1], signatures.ravel()
        ),
    )


def _make_sequential_predicate(
    similarity: MinHashConfig, signatures: pa.Array
) -> PairPredicate:
    return partial(similarity.survivors, binary_values(signatures, np.uint8)[1])


def _make_exact_predicate(similarity: MinHashConfig, texts: pa.Array) -> PairPredicate:
    shingle_batches = [
        similarity.shingles(text_slice) for text_slice in iter_text_slices(texts)
    ]
    signatures = np.concatenate(
        [similarity.signatures(*batch) for batch in shingle_batches]
    )
    filter_candidates = partial(similarity.survivors, signatures)
    shingle_sets = [
        shingle_set
        for bounds, shingles in shingle_batches
        for shingle_set in np.split(shingles, bounds[1:-1])
    ]

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        candidates = filter_candidates(left, right)
        pairs = zip(left[candidates].tolist(), right[candidates].tolist())
        return candidates[
            [similarity.holds(shingle_sets[i], shingle_sets[j]) for i, j in pairs]
        ]

    return verify_pairs
