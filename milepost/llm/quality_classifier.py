"""A weakly supervised quality classifier, trained without human labels.

Labelling functions vote on every document, and a label model converts the votes into probabilistic
labels. These train a logistic regression over hashed words and word shapes. The votes are not used
as features, so the classifier also scores texts on which the functions abstain or disagree.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from milepost.llm.label_model import LABELLING_FUNCTIONS, LabelModel, LabellingFunction
from milepost.llm.logistic import log_loss, minimise, sigmoid
from milepost.llm.runtime import (
    binary_array,
    binary_values,
    apply_text_udf,
    struct_array,
    sum_batches,
    with_struct_fields,
)
from milepost.llm.text_statistics import (
    SYMBOLS,
    compute_text_counts,
    compute_text_ratios,
)
from milepost.llm.words import Words, distinct, mix64, segment_sums
from milepost.scratch import materialize, scratch_scope

WORD_BUCKETS, SHAPE_BUCKETS = 2**14, 2**12
NUM_BUCKETS = WORD_BUCKETS + SHAPE_BUCKETS
FEATURE_DTYPE = np.dtype([("bucket", "<u2"), ("value", "<u2")])
VALUE_SCALE = 2**16 - 1
MAX_LABELLING_FUNCTIONS = 12
ROWS_PER_SLICE = 256

# Character classes for word-shape features. All other characters share one default class.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    SYMBOLS,
    "\"'()[]-",
)
BYTE_TO_CHARACTER_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(CHARACTER_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint64,
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. The last element of ``weights`` is the intercept."""

    labellers: Sequence[LabellingFunction]
    label_model: LabelModel
    weights: np.ndarray

    def accuracies(self) -> list[tuple[LabellingFunction, float]]:
        return list(zip(self.labellers, self.label_model.accuracies().tolist()))

    def assess(self, texts: pa.Array) -> pa.StructArray:
        words = Words.between_spaces(texts)
        bounds, features = _extract_features(words, words.hashes())
        buckets = features["bucket"]
        values = features["value"] / VALUE_SCALE
        margins = _compute_margins(self.weights, bounds, buckets, values)
        score = np.where(np.diff(bounds) > 0, sigmoid(margins), 0.0)
        return struct_array(score=score, kept=score >= 0.5)


def fit_quality(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_passes: int = 12,
    l2_penalty: float = 1e-4,
) -> QualityModel:
    """Train on every row of ``docs``, in at most ``max_passes`` over the materialized features.

    Only aggregates are collected to the driver: one count per vote pattern (about half a million
    at most, given the limit on ``labellers``) and one gradient per pass.
    """
    if not 0 < len(labellers) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"There must be 1 to {MAX_LABELLING_FUNCTIONS} labellers")
    votes_and_features = apply_text_udf(
        docs,
        partial(_compute_votes_and_features, labellers),
        "votes binary, features binary",
    )
    with scratch_scope(docs.sparkSession):
        train_df = materialize(
            docs.select(votes_and_features.alias("described")).select("described.*")
        )
        patterns, counts = (
            train_df.groupBy("votes").count().toArrow().sort_by("votes").columns
        )
        patterns, counts = (
            _decode_votes(patterns.combine_chunks(), len(labellers)),
            counts.to_numpy(),
        )
        label_model = LabelModel.fit(patterns, counts)
        n_rows = max(counts.sum(), 1)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            means = (
                sum_batches(
                    train_df,
                    partial(_compute_gradient_and_loss, label_model, weights),
                    NUM_BUCKETS + 2,
                )
                / n_rows
            )
            l2_gradient = l2_penalty * np.append(weights[:-1], 0)
            return means[-1] + l2_gradient @ weights / 2, means[:-1] + l2_gradient

        initial_weights = np.append(
            np.zeros(NUM_BUCKETS), np.log(label_model.prior / (1 - label_model.prior))
        )
        return QualityModel(
            labellers, label_model, minimise(objective, initial_weights, max_passes)
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a text is high quality, and ``kept`` (score >= 0.5).

    Null texts and texts without words score 0. The score depends only on the text, so duplicate
    rows score the same and ids are ignored. No shuffle is needed, and other columns pass through.
    """
    return with_struct_fields(
        docs, apply_text_udf(docs, model.assess, "score double, kept boolean")
    )


def _compute_votes_and_features(
    labellers: Sequence[LabellingFunction], texts: pa.Array
) -> pa.StructArray:
    words = Words.between_spaces(texts)
    hashes = words.hashes()
    counts = compute_text_counts(words, hashes)
    stats = counts | compute_text_ratios(counts)
    votes = np.column_stack([labeller.vote(stats) for labeller in labellers])
    bounds, features = _extract_features(words, hashes)
    return struct_array(
        votes=binary_array(np.arange(len(texts) + 1) * len(labellers), votes.ravel()),
        features=binary_array(bounds, features.view(np.uint32)),
    )


def _extract_features(
    words: Words, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse features: the square root of the fraction of a text's words in each bucket.

    A word's shape encodes the classes of its first and last characters, its binned length, and
    whether it repeats the previous word.
    """
    is_repeat = np.append(np.diff(hashes, prepend=np.uint64(0)) == 0, False)
    is_repeat[words.bounds] = False
    length_bin = np.minimum((words.ends - words.starts) // 2, 7).astype(np.uint64)
    first_class = BYTE_TO_CHARACTER_CLASS[words.data[words.starts]]
    last_class = BYTE_TO_CHARACTER_CLASS[words.data[words.ends - 1]]
    shapes = mix64(
        first_class << 8 | last_class << 4 | length_bin << 1 | is_repeat[:-1]
    )
    buckets = np.empty((len(hashes), 2), np.uint32)
    buckets[:, 0], buckets[:, 1] = (
        hashes % WORD_BUCKETS,
        WORD_BUCKETS + shapes % SHAPE_BUCKETS,
    )
    bounds, unique_buckets, counts = distinct(2 * words.bounds, buckets.ravel())
    features = np.empty(len(unique_buckets), FEATURE_DTYPE)
    features["bucket"] = unique_buckets
    frequencies = counts / np.repeat(np.diff(words.bounds), np.diff(bounds))
    features["value"] = VALUE_SCALE * np.sqrt(frequencies)
    return bounds, features


def _decode_votes(column: pa.Array, n_labellers: int) -> np.ndarray:
    return binary_values(column, np.uint8)[1].reshape(-1, n_labellers)


def _compute_margins(
    weights: np.ndarray, bounds: np.ndarray, buckets: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return segment_sums(bounds, weights[buckets] * values) + weights[-1]


def _compute_gradient_and_loss(
    label_model: LabelModel, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield one vector per slice of rows: the log-loss gradient followed by the loss."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_SLICE):
            rows = batch.slice(start, ROWS_PER_SLICE)
            targets = label_model.posterior(
                _decode_votes(rows["votes"], label_model.chances.shape[1])
            )
            bounds, features = binary_values(rows["features"], FEATURE_DTYPE)
            buckets = features["bucket"].astype(np.intp)
            values = features["value"] / VALUE_SCALE
            loss, margin_grads = log_loss(
                _compute_margins(weights, bounds, buckets, values), targets
            )
            gradient = np.bincount(
                buckets, values * np.repeat(margin_grads, np.diff(bounds)), NUM_BUCKETS
            )
            yield np.append(gradient, [margin_grads.sum(), loss])
