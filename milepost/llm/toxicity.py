"""Toxicity scoring by k-nearest-neighbour search over labelled documents.

Topic and language dominate the cosine similarity of long texts, so a few abusive words barely
affect it. The TF-IDF space therefore gives a full dimension to each marker (a word or prefix
associated with toxic examples), while all other words together carry the weight of one term. That
weight is split between one shared dimension and a dimension per word. A vector thus captures which
markers a text contains, their density, and the words that occur with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, log, pmod, when, xxhash64

from milepost.llm.block_max import SparseRows, TieredIndex
from milepost.llm.labels import get_valid_labels
from milepost.llm.logistic import log_loss, minimise, sigmoid
from milepost.llm.runtime import (
    binary_array,
    binary_values,
    apply_text_udf,
    list_array,
    map_batches,
    release_memory,
    struct_array,
    sum_batches,
    iter_text_slices,
    text_or_empty,
    with_struct_fields,
)
from milepost.llm.words import (
    Words,
    counts_to_bounds,
    hash_spans,
    segment_ids,
    segment_sums,
)
from milepost.scratch import materialize, scratch_scope

OTHER_WORDS_TERM = 0
CALIBRATION_MODULUS = 5
EXAMPLE_PARTITIONS = 12
EXAMPLE_SORT_COLUMNS = ("doc_id", "label", "calibrates")

# Enough text to fill several of the index's query batches.
SCORING_SLICE_BYTES = 2**21

# Prefixes of these lengths approximate stemming by pooling the counts of inflected forms.
PREFIX_LENGTHS = range(4, 9)

# Fraction of the non-marker words' squared weight assigned to the per-word dimensions.
WORD_TERM_FRACTION = 0.25

# Marker-free texts are closer to each other than to any with an OTHER_WORDS_TERM weight below this.
PLAIN_WEIGHT = (1 - WORD_TERM_FRACTION) ** 1.5

# A marker needs this lift in toxic over clean examples and must pass a G-test at p < 0.001.
MIN_LIFT, MIN_G = 4, 10.83

# Initial calibration coefficients: intercept, toxic vote weight and clean vote weight.
DEFAULT_CALIBRATION = np.array([-1.0, 8.0, -8.0])

VECTOR_SCHEMA = "terms binary, weights binary"
PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id long, similarity double, toxic int>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """Terms in id order: ``OTHER_WORDS_TERM``, hashed ``markers`` by rank, then hashed ``words``.

    The words are sorted for binary search; a hash table would use five times the memory.
    """

    markers: pd.Index
    words: np.ndarray

    @property
    def first_word(self) -> int:
        return len(self.markers) + 1

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return the term frequencies of each text.

        A word counts as the top-ranked marker among itself and its prefixes, or otherwise as
        ``OTHER_WORDS_TERM``. Only words seen in the examples can match an example, so only they
        get per-word terms.
        """
        words = Words.terms(texts)
        n_terms = self.first_word + len(self.words)
        text_ids = segment_ids(words.bounds)
        codes, unique_hashes = pd.factorize(words.hashes())
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        hashes, source_indices = _hash_words_and_prefixes(
            words, word_indices, unique_hashes
        )
        ranks = self.markers.get_indexer(hashes) + 1
        best_ranks = np.full(len(unique_hashes), self.first_word)
        np.minimum.at(best_ranks, codes[source_indices[ranks > 0]], ranks[ranks > 0])
        is_other = best_ranks == self.first_word
        vocab_indices = np.where(is_other, self._find_words(unique_hashes), -1)[codes]
        term_keys = (
            text_ids * n_terms + np.where(is_other, OTHER_WORDS_TERM, best_ranks)[codes]
        )
        word_keys = (text_ids * n_terms + self.first_word + vocab_indices)[
            vocab_indices >= 0
        ]
        keys, counts = np.unique(
            np.concatenate([term_keys, word_keys]), return_counts=True
        )
        bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * n_terms)
        terms = (keys % n_terms).astype(np.int32)
        counts = counts.astype(np.int32)
        return struct_array(
            terms=list_array(bounds, terms), counts=list_array(bounds, counts)
        )

    def _find_words(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in ``words``, or -1 if it is missing."""
        order = np.argsort(hashes)
        pos = np.searchsorted(self.words, hashes[order])
        order = order[pos < len(self.words)]
        pos = pos[pos < len(self.words)]
        indices = np.full(len(hashes), -1)
        indices[order] = np.where(self.words[pos] == hashes[order], pos, -1)
        return indices


@dataclass(frozen=True)
class ExampleIndex:
    """A nearest-neighbour index of labelled examples, sorted by document id."""

    index: TieredIndex
    doc_ids: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, examples: DataFrame, first_word: int, neighbours: int) -> ExampleIndex:
        """Index the output of ``_with_tf_idf``, collecting one small partition at a time."""
        partitioned = examples.repartitionByRange(
            EXAMPLE_PARTITIONS, *EXAMPLE_SORT_COLUMNS
        )
        doc_ids = []
        labels = []
        ends = [0]
        terms = bytearray()
        weights = bytearray()
        for row in partitioned.sortWithinPartitions(
            *EXAMPLE_SORT_COLUMNS
        ).toLocalIterator():
            doc_ids.append(row.doc_id)
            labels.append(row.label)
            terms += row.terms
            weights += row.weights
            ends.append(len(terms))
        terms = np.frombuffer(terms, np.int32)
        weights = np.frombuffer(weights, np.float32)
        vectors = SparseRows(np.array(ends) // terms.itemsize, terms, weights)
        release_memory()
        index = TieredIndex(vectors, first_word, neighbours, PLAIN_WEIGHT)
        return cls(index, np.array(doc_ids, np.int64), np.array(labels, np.int32))

    def vote(self, vectors: SparseRows) -> tuple[np.ndarray, pa.ListArray]:
        """Return each vector's features (1, toxic votes, clean votes) and nearest neighbours."""
        rows, cosines = self.index.search(vectors)
        found, cosines = rows >= 0, np.minimum(cosines, 1)
        is_toxic = np.zeros(rows.shape, bool)
        is_toxic[found] = self.labels[rows[found]]
        weights = cosines**2 / self.index.k
        toxic = (weights * is_toxic).sum(axis=1)
        clean = (weights * ~is_toxic).sum(axis=1)
        doc_ids = self.doc_ids[rows[found]]
        labels = self.labels[rows[found]]
        matches = struct_array(doc_id=doc_ids, similarity=cosines[found], toxic=labels)
        evidence = list_array(counts_to_bounds(found.sum(axis=1)), matches)
        return np.column_stack([np.ones(len(toxic)), toxic, clean]), evidence


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    idf: np.ndarray
    voters: ExampleIndex
    calibration: np.ndarray

    def assess(self, texts: pa.Array) -> pa.StructArray:
        vectors = tf_idf(
            self.vocabulary.count(texts), self.idf, self.vocabulary.first_word
        )
        votes, evidence = self.voters.vote(vectors)
        score = np.where(
            votes[:, 1:].any(axis=1), sigmoid(votes @ self.calibration), 0.0
        )
        return struct_array(score=score, evidence=evidence)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_markers: int = 2048,
    neighbours: int = 15,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents with a ``labels.toxic``, sampled by hash.

    The model holds the examples' full vocabulary and is broadcast to every task. Document
    frequencies are computed over all of ``docs``. A fifth of the examples are held out of marker
    selection and scored against the rest for calibration. Examples are deduplicated by text and
    label; null, duplicate and conflicting labels are handled by ``get_valid_labels``.
    """
    sampled = (
        get_valid_labels(labels, "toxic")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    labelled = labelled.groupBy("text", "label").agg(
        F.min("doc_id").cast("long").alias("doc_id")
    )
    is_holdout = pmod(xxhash64("text"), CALIBRATION_MODULUS) == 0
    with scratch_scope(docs.sparkSession):
        labelled = materialize(labelled.withColumn("calibrates", is_holdout))
        markers = _select_markers(labelled.where(~col("calibrates")), max_markers)
        other_words = np.setdiff1d(_collect_word_hashes(labelled), markers)
        vocabulary = Vocabulary(pd.Index(markers), other_words)
        idf = _compute_idf(docs, vocabulary)
        first_word = vocabulary.first_word
        if labelled.count() > max_examples:
            labelled = labelled.orderBy(*EXAMPLE_SORT_COLUMNS, "text").limit(
                max_examples
            )
        examples = materialize(_with_tf_idf(labelled, vocabulary, idf).drop("text"))
        calibration = _calibrate(
            *_compute_calibration_votes(examples, first_word, neighbours)
        )
        index = ExampleIndex.of(examples, first_word, neighbours)
    return ToxicityModel(vocabulary, idf, index, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``evidence``, its nearest examples.

    Scores depend only on the text, so duplicate rows get the same score and input ids are ignored.
    Similarity ties are broken by example id. A null text or one with no words has no neighbours and
    scores 0, as does every text if the model has no examples. No shuffle is needed.
    """
    return with_struct_fields(docs, _prediction_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, with no added columns."""
    return docs.where(_prediction_column(docs, model)["score"] < threshold)


def _prediction_column(docs: DataFrame, model: ToxicityModel) -> Column:
    """Build the prediction column from a broadcast model.

    A broadcast is stored once per process, whereas a closure would also keep a pickled copy.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        docs,
        lambda texts: broadcast_model.value.assess(texts),
        PREDICTION_SCHEMA,
        SCORING_SLICE_BYTES,
    )


def tf_idf(term_counts: pa.StructArray, idf: np.ndarray, first_word: int) -> SparseRows:
    """Return L2-normalised vectors with weights (1 + ln tf) * idf.

    Per-word terms (ids from ``first_word`` on) are scaled down to take ``WORD_TERM_FRACTION`` of
    the squared weight of ``OTHER_WORDS_TERM``.
    """
    terms, counts = term_counts.flatten()
    bounds = counts_to_bounds(terms.value_lengths().to_numpy())
    terms = terms.flatten().to_numpy()
    text_ids = segment_ids(bounds)
    squares = ((1 + np.log(counts.flatten().to_numpy())) * idf[terms]) ** 2
    is_word = terms >= first_word
    is_shared = terms == OTHER_WORDS_TERM
    word_sums = segment_sums(bounds, squares * is_word)
    shared_sums = segment_sums(bounds, squares * is_shared)
    squares[is_word] *= (
        WORD_TERM_FRACTION
        * shared_sums[text_ids[is_word]]
        / word_sums[text_ids[is_word]]
    )
    squares[is_shared] *= 1 - WORD_TERM_FRACTION
    weights = np.sqrt(squares / segment_sums(bounds, squares)[text_ids])
    return SparseRows(bounds, terms, weights.astype(np.float32))


def _with_tf_idf(
    examples: DataFrame, vocabulary: Vocabulary, idf: np.ndarray
) -> DataFrame:
    """Add each text's ``tf_idf`` vector as binary ``terms`` and ``weights`` columns."""

    def vectorize(texts: pa.Array) -> pa.StructArray:
        bounds, terms, weights = tf_idf(
            vocabulary.count(texts), idf, vocabulary.first_word
        )
        terms = binary_array(bounds, terms)
        weights = binary_array(bounds, weights)
        return struct_array(terms=terms, weights=weights)

    return with_struct_fields(
        examples, apply_text_udf(examples, vectorize, VECTOR_SCHEMA)
    )


def _compute_calibration_votes(
    examples: DataFrame, first_word: int, neighbours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the votes and labels of the holdout examples, using the rest as neighbours."""
    sc = examples.sparkSession.sparkContext
    is_holdout = col("calibrates")
    index = sc.broadcast(
        ExampleIndex.of(examples.where(~is_holdout), first_word, neighbours)
    )

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, terms = binary_values(batch["terms"], np.int32)
            _, weights = binary_values(batch["weights"], np.float32)
            votes, _ = index.value.vote(SparseRows(bounds, terms, weights))
            passthrough = {name: batch[name] for name in ("doc_id", "label")}
            yield pa.record_batch(
                passthrough | {"toxic": votes[:, 1], "clean": votes[:, 2]}
            )

    holdout = examples.where(is_holdout).select("doc_id", "label", "terms", "weights")
    votes_df = map_batches(
        holdout, compute_votes, "doc_id long, label int, toxic double, clean double"
    )
    try:
        table = votes_df.toArrow().sort_by(
            [(name, "ascending") for name in votes_df.columns]
        )
    finally:
        index.destroy()
    _, labels, toxic, clean = (column.to_numpy() for column in table.columns)
    return np.column_stack([np.ones(len(labels)), toxic, clean]), labels


def _hash_words_and_prefixes(
    words: Words, word_indices: np.ndarray, word_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the given words, then their proper prefixes, and each hash's word index."""
    remaining = word_indices
    ends = words.starts[word_indices]
    hashes = [word_hashes]
    source_indices = [remaining]
    for prefix_length in range(1, PREFIX_LENGTHS.stop):
        ends = ends + 1
        while (is_continuation := words.data[ends] >> 6 == 0b10).any():
            ends += is_continuation
        is_proper_prefix = ends < words.ends[remaining]
        remaining = remaining[is_proper_prefix]
        ends = ends[is_proper_prefix]
        if prefix_length in PREFIX_LENGTHS:
            # Invert the bits so a prefix doesn't collide with an identical whole word.
            hashes.append(~hash_spans(words.data, words.starts[remaining], ends))
            source_indices.append(remaining)
    return np.concatenate(hashes), np.concatenate(source_indices)


def _collect_word_hashes(examples: DataFrame) -> np.ndarray:
    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                hashes = pd.unique(Words.terms(texts).hashes())
                yield pa.record_batch({"word": hashes.view(np.int64)})

    words = map_batches(examples.select("text"), hash_words, "word long").distinct()
    return words.toArrow()["word"].to_numpy().view(np.uint64)


def _select_markers(examples: DataFrame, max_markers: int) -> np.ndarray:
    totals = examples.agg(count_if(col("label") == 1), count_if(col("label") == 0))
    n_toxic, n_clean = totals.first()
    if not (n_toxic and n_clean):
        return np.zeros(0, np.uint64)
    schema = "word long, toxic long, clean long"
    partial_counts = map_batches(examples.select("text", "label"), _count_words, schema)
    toxic, clean = col("toxic"), col("clean")
    counts = (
        partial_counts.groupBy("word")
        .sum("toxic", "clean")
        .toDF(*partial_counts.columns)
    )
    per_class_loglik = _log_likelihood(toxic, n_toxic) + _log_likelihood(clean, n_clean)
    g_stat = 2 * (per_class_loglik - _log_likelihood(toxic + clean, n_toxic + n_clean))
    markers = counts.where(
        (g_stat >= MIN_G) & (toxic / n_toxic >= MIN_LIFT * clean / n_clean)
    )
    top_markers = markers.orderBy(g_stat.desc(), "word").limit(max_markers)
    return top_markers.toArrow()["word"].to_numpy().view(np.uint64)


def _log_likelihood(hits: Column, trials: int) -> Column:
    """Return the Bernoulli log-likelihood of ``hits`` in ``trials`` at the observed rate."""
    hit, miss = (
        when(n > 0, n * log(n / trials)).otherwise(0) for n in (hits, trials - hits)
    )
    return hit + miss


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and clean document frequencies of each word and prefix, per slice."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in iter_text_slices(batch["text"], 2**22):
            words = Words.terms(texts)
            terms, source_indices = _hash_words_and_prefixes(
                words, np.arange(len(words.starts)), words.hashes()
            )
            codes, hashes = pd.factorize(terms)
            text_ids = segment_ids(words.bounds)[source_indices]
            term_ids, text_ids = np.divmod(
                pd.unique(codes * len(texts) + text_ids), len(texts)
            )
            counts = np.bincount(
                2 * term_ids + labels[text_ids], minlength=2 * len(hashes)
            )
            clean, toxic = counts[0::2], counts[1::2]
            yield pa.record_batch(
                {"word": hashes.view(np.int64), "toxic": toxic, "clean": clean}
            )
            labels = labels[len(texts) :]


def _compute_idf(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute each term's smoothed IDF. An extra trailing counter tracks the document count."""
    n_terms = vocabulary.first_word + len(vocabulary.words)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for texts in iter_text_slices(batch["text"], SCORING_SLICE_BYTES):
                terms = vocabulary.count(texts).field("terms").flatten().to_numpy()
                yield np.append(np.bincount(terms, minlength=n_terms), len(texts))

    frequencies = sum_batches(
        docs.select(text_or_empty().alias("text")), count_doc_freqs, n_terms + 1
    )
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))


def _calibrate(
    votes: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.02
) -> np.ndarray:
    """Fit a logistic regression on the votes.

    L2 regularisation keeps the weights near ``DEFAULT_CALIBRATION`` when there are few labels.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grads = log_loss(votes @ weights, labels)
        delta = weights - DEFAULT_CALIBRATION
        return (
            loss + l2_penalty / 2 * (delta @ delta),
            logit_grads @ votes + l2_penalty * delta,
        )

    return minimise(objective, DEFAULT_CALIBRATION, evaluations=200)
