"""Filter low-quality documents with two fixed rules and anomaly detection on text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, lit, struct, xxhash64

from milepost.llm.isolation_forest import IsolationForest
from milepost.llm.labels import get_valid_labels
from milepost.llm.runtime import apply_text_udf, struct_array
from milepost.llm.text_statistics import (
    COUNTS,
    compute_text_counts,
    compute_text_ratios,
)
from milepost.llm.words import Words
from milepost.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SCORE_STEPS = 1000


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    n_trees: int = 200,
    rows_per_tree: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``anomaly_score`` and ``kept`` for each row.

    A text fails the base rules if it has fewer than 20 words (including null and empty texts) or
    over 30% of its words are in repeated passages. An isolation forest scores all texts; as in the
    standard algorithm, each tree is fitted on ``rows_per_tree`` documents sampled from the whole
    corpus. Texts that pass the base rules are kept up to the score cutoff that best matches their
    ``labels.quality``. If none of them is labelled, only the base rules apply.

    Identical texts get identical results and are deduplicated before sampling. Rows with a null or
    duplicate id are evaluated like any other row. Other columns are ignored.
    """
    counts_struct = apply_text_udf(
        docs, _compute_text_counts, ", ".join(f"{name} long" for name in COUNTS)
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    counts = docs.select("doc_id", counts_struct.alias("counts")).select(
        "doc_id", "counts.*"
    )
    counts = materialize(counts.withColumn("base_failed", base_failed))

    distinct_counts = counts.select(*COUNTS).distinct()
    sample = distinct_counts.orderBy(xxhash64(lit(seed), *COUNTS)).limit(
        n_trees * rows_per_tree
    )
    forest = IsolationForest.grow(
        _to_feature_matrix(sample.toArrow().columns), n_trees, rows_per_tree, seed
    )
    scored = materialize(counts.withColumn("anomaly_score", _score(forest)))

    score_bin = floor(col("anomaly_score") * SCORE_STEPS)
    labelled = scored.filter(~col("base_failed")).join(
        get_valid_labels(labels, "quality"), "doc_id"
    )
    gains = labelled.groupBy(score_bin).agg(F.sum(2 * col("label") - 1)).collect()
    return scored.withColumn(
        "kept", ~col("base_failed") & (score_bin <= find_best_cutoff(gains))
    )


def find_best_cutoff(gains: list[tuple[int, int]]) -> int:
    """Return the cutoff with the fewest errors, given each score bin's good minus bad label count.

    Ties go to the highest cutoff, which is placed halfway to the next labelled bin.
    """
    score_bins, bin_gains = zip((-1, 0), *sorted(gains))
    cumulative_gains = np.cumsum(bin_gains)
    best = np.flatnonzero(cumulative_gains == cumulative_gains.max())[-1]
    return (
        SCORE_STEPS
        if best == len(gains)
        else (score_bins[best] + score_bins[best + 1]) // 2
    )


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = Words.between_spaces(texts)
    return struct_array(**compute_text_counts(words, words.hashes()))


def _to_feature_matrix(counts: list[pa.Array]) -> np.ndarray:
    """Convert text counts to a matrix of ratio features, each scaled to roughly [0, 1]."""
    ratios = compute_text_ratios(
        {name: column.to_numpy() for name, column in zip(COUNTS, counts)}
    )
    ratios["word_length"] = np.log1p(ratios["word_length"]) / 2
    return np.column_stack(list(ratios.values()))


def _score(forest: IsolationForest) -> Column:
    @arrow_udf("double")
    def anomaly_score(counts: pa.Array) -> pa.Array:
        return pa.array(forest.score(_to_feature_matrix(counts.flatten())))

    return anomaly_score(struct(*COUNTS))
